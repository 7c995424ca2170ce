WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY score DESC) AS old_rank,
           rank() OVER (ORDER BY score_all_rules DESC) AS new_rank
    FROM ${score_components}
)
SELECT (10 * floor(score / 10))::INT AS score_band,
       (10 * floor(score_all_rules / 10))::INT AS all_rules_band,
       count(*) AS household_count, avg(score_all_rules - score) AS mean_added_points,
       count(*) FILTER (new_rank < old_rank) AS moved_up,
       count(*) FILTER (new_rank > old_rank) AS moved_down
FROM ranked
GROUP BY ALL
