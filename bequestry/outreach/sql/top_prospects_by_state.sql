SELECT account_id, country_code, state_code,
       row_number() OVER (PARTITION BY country_code, state_code ORDER BY score DESC, account_id)
           ::INT AS state_position,
       score, count(*) OVER (PARTITION BY country_code, state_code) AS candidate_count
FROM ${household_regions}
WHERE points_planned_gift = 0
QUALIFY state_position <= 25
