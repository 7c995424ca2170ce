-- By brute force: every combination of points against every combination that a model has.
WITH households AS (
    SELECT account_id, is_model, [*COLUMNS('^points_')] AS points
    FROM (SELECT * EXCLUDE (points_planned_gift), points_planned_gift <> 0 AS is_model
          FROM ${score_components})
),
distances AS (
    SELECT target.points, model.account_id,
           list_sum([abs(p - model.points[place]) FOR p, place IN target.points])::INT AS distance
    FROM (SELECT DISTINCT points FROM households WHERE NOT is_model) AS target
    JOIN households AS model ON model.is_model
    QUALIFY distance = min(distance) OVER (PARTITION BY target.points)
),
nearest AS (
    SELECT points, distance, min(account_id) AS lowest, count(*) AS models
    FROM distances
    GROUP BY ALL
)
SELECT account_id, lowest AS nearest_account_id, distance AS nearest_distance,
       coalesce(models, 0) AS nearest_count
FROM households LEFT JOIN nearest USING (points)
WHERE NOT is_model
