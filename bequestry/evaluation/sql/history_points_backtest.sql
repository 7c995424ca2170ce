WITH planned AS (
    SELECT account_id, min(year(created_at)) AS planned_year
    FROM opportunities
    WHERE lower(rtrim(gift_type, ' ')) = 'planned gift'
    GROUP BY account_id
),
known AS (
    SELECT account_id, as_of_year::INT AS as_of_year, min(close_date) AS first_day,
           list_reverse_sort(list(DISTINCT gift_year)) AS years
    FROM ${received_gifts}
    JOIN range(2017, 2022) AS ends(as_of_year) ON greatest(gift_year, year(created_at)) <= as_of_year
    GROUP BY ALL
),
points AS (
    SELECT account_id, as_of_year,
           if(years[1] >= as_of_year - 1, len([y FOR y, n IN years IF y + n - 1 = years[1]]), 0) AS run,
           CASE WHEN run > 14 THEN 25 WHEN run > 10 THEN 20 WHEN run > 7 THEN 15 ELSE 0 END
               + if(len([y FOR y IN years IF y >= as_of_year - 5]) >= 3, 5, 0)
               + CASE WHEN len(years) >= 10 THEN 13 WHEN len(years) >= 8 THEN 10 ELSE 0 END
               + if(first_day <= DATE '2004-12-31', 5, 0) AS history_points
    FROM known
)
SELECT as_of_year, history_points, count(*) AS household_count,
       count(*) FILTER (planned_year <= as_of_year + 3) AS planned_count,
       planned_count / household_count AS planned_rate,
       planned_rate * sum(household_count) OVER y / nullif(sum(planned_count) OVER y, 0) AS lift
FROM points
SEMI JOIN ${extract_households} USING (account_id)
LEFT JOIN planned USING (account_id)
WHERE (planned_year <= as_of_year) IS NOT TRUE
GROUP BY as_of_year, history_points
WINDOW y AS (PARTITION BY as_of_year)
