WITH known AS (
    SELECT account_id, as_of_year::INT AS as_of_year, min(close_date) AS first_day,
           list_reverse_sort(list(DISTINCT gift_year)) AS years
    FROM ${received_gifts} JOIN range(2015, 2025) AS ends(as_of_year) ON gift_year <= as_of_year
    GROUP BY ALL
)
SELECT account_id, as_of_year,
       if(years[1] >= as_of_year - 1, len([y FOR y, place IN years IF y + place - 1 = years[1]]), 0)
           ::INT AS streak_years,
       len([y FOR y IN years IF y >= as_of_year - 5])::INT AS recent_years,
       len(years)::INT AS giving_years,
       CASE WHEN streak_years > 14 THEN 25 WHEN streak_years > 10 THEN 20
            WHEN streak_years > 7 THEN 15 ELSE 0 END
           + if(recent_years >= 3, 5, 0)
           + CASE WHEN giving_years >= 10 THEN 13 WHEN giving_years >= 8 THEN 10 ELSE 0 END
           + if(first_day <= DATE '2004-12-31', 5, 0) AS history_points
FROM known
