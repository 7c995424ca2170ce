WITH numbered AS (
    SELECT *, gift_year - dense_rank() OVER (PARTITION BY account_id ORDER BY gift_year) AS run
    FROM ${received_gifts}
)
SELECT account_id, min(gift_year) AS start_year, max(gift_year) AS end_year,
       end_year - start_year + 1 AS streak_years, count(*) AS gift_count,
       sum(coalesce(amount, 0)) AS total_amount, end_year IN (2023, 2024) AS is_current,
       row_number() OVER (PARTITION BY account_id ORDER BY streak_years DESC, end_year DESC) = 1
           AS is_longest
FROM numbered
GROUP BY account_id, run
