WITH firsts AS (
    SELECT DISTINCT ON (account_id, rule_name) *
    FROM ${qualifying_opportunities}
    ORDER BY created_at, opportunity_id
),
running AS (
    SELECT *, (score - points_planned_gift - points_stock_gift - points_daf_gift
               + sum(points) OVER (PARTITION BY account_id ORDER BY created_at, opportunity_id)
              )::INT AS score_after
    FROM firsts JOIN ${summed_points} USING (account_id)
)
SELECT account_id, opportunity_id, created_at, score_after - points AS score_before, score_after
FROM running
WHERE score_before < 30 AND score_after >= 30
