WITH placed AS (
    SELECT *, row_number() OVER (state ORDER BY score DESC, account_id) - 1 AS ahead,
           (count(*) OVER state + 99) // 100 AS needed
    FROM ${household_regions}
    WHERE score >= 30 AND points_planned_gift = 0
    WINDOW state AS (PARTITION BY country_code, state_code)
)
SELECT account_id, country_code, state_code,
       if(ahead // needed % 2 = 0, 1 + ahead % needed, needed - ahead % needed) AS portfolio, score
FROM placed
