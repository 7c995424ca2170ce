WITH gifts AS ${received_gifts},
latest AS (
    SELECT DISTINCT ON (account_id) account_id, close_date, amount
    FROM gifts
    WHERE gift_year < 2024
    ORDER BY close_date DESC, opportunity_id DESC
)
SELECT account_id, consecutive_years,
       CASE WHEN consecutive_years + 1 BETWEEN 8 AND 10 THEN 15
            WHEN consecutive_years + 1 BETWEEN 11 AND 14 THEN 20
            WHEN consecutive_years + 1 >= 15 THEN 25
            ELSE 0 END AS points_if_giving,
       close_date AS last_gift_date, amount AS last_gift_amount
FROM ${extract_households}
LEFT JOIN latest USING (account_id)
WHERE consecutive_years >= 7 AND NOT isnan(consecutive_years)
  AND gifts_year_1 >= 1 AND NOT isnan(gifts_year_1)
  AND (gifts_year_0 IS NULL OR gifts_year_0 < 1 OR isnan(gifts_year_0))
  AND account_id NOT IN (SELECT account_id FROM gifts WHERE gift_year = 2024)
