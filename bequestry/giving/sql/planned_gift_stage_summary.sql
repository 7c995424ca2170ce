WITH planned AS (
    SELECT DISTINCT * REPLACE (lower(rtrim(stage_name, ' ')) AS stage_name)
    FROM opportunities
    WHERE lower(rtrim(gift_type, ' ')) = 'planned gift'
)
SELECT year(created_at)::INT AS created_year, stage_name, count(*) AS opportunity_count,
       count(DISTINCT account_id) AS account_count,
       sum(if(amount > 0, amount, 0)) AS positive_amount,
       count(*) FILTER (opportunity_id IN (SELECT opportunity_id FROM ${qualifying_opportunities}))
           AS earning_count
FROM planned
GROUP BY created_year, stage_name
