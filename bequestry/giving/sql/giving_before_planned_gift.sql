WITH typed AS (SELECT DISTINCT *, lower(rtrim(gift_type, ' ')) AS kind FROM opportunities),
planners AS (
    SELECT account_id, min(created_at)::DATE AS planned_on
    FROM typed
    WHERE kind = 'planned gift' AND account_id IS NOT NULL
    GROUP BY account_id
)
SELECT planners.account_id, planned_on, count(opportunity_id) AS prior_gifts,
       count(DISTINCT year(close_date))::INT AS prior_years,
       sum(coalesce(amount, 0)) AS prior_amount,
       count(*) FILTER (kind IN ('stock gift', 'donor advised fund')) AS asset_gifts,
       (planned_on - max(close_date))::INT AS days_since_last,
       last(amount ORDER BY close_date, opportunity_id) AS last_amount
FROM planners
LEFT JOIN (SELECT * FROM typed
           WHERE kind IS DISTINCT FROM 'planned gift'
             AND lower(rtrim(stage_name, ' ')) = 'closed won') AS gift
       ON gift.account_id = planners.account_id AND close_date < planned_on
GROUP BY planners.account_id, planned_on
