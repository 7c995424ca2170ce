WITH gifts AS ${received_gifts},
donor_years AS (
    SELECT account_id, min(gift_year) AS cohort_year, list(DISTINCT gift_year) AS years,
           unnest(range(min(gift_year), 2025))::INT AS giving_year
    FROM gifts
    GROUP BY account_id
),
amounts AS (
    SELECT account_id, gift_year AS giving_year, sum(amount) AS amount FROM gifts GROUP BY ALL
)
SELECT cohort_year, giving_year, count(*) AS cohort_size,
       count(*) FILTER (list_contains(years, giving_year)) AS active_count,
       count(*) FILTER (len([y FOR y IN years IF y <= giving_year]) = giving_year - cohort_year + 1)
           AS unbroken_count,
       active_count / cohort_size AS retention,
       sum(coalesce(amount, 0)) AS total_amount
FROM donor_years LEFT JOIN amounts USING (account_id, giving_year)
GROUP BY cohort_year, giving_year
