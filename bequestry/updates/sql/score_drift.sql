WITH sides AS (
    SELECT *, false AS is_after FROM ${summed_points}
    UNION ALL SELECT *, true FROM ${updated_points}
),
bins AS (
    SELECT replace(name, 'points_', '') AS measure_name,
           if(name = 'score', floor(value / 10), value) AS bin,
           count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
           sum(value) FILTER (NOT is_after) AS sum_before, sum(value) FILTER (is_after) AS sum_after
    FROM sides UNPIVOT (value FOR name IN (COLUMNS('^points_|^score')))
    GROUP BY ALL
),
shares AS (
    SELECT *,
           (n_before + 0.5) / (sum(n_before) OVER m + 0.5 * count(*) OVER m) AS share_before,
           (n_after + 0.5) / (sum(n_after) OVER m + 0.5 * count(*) OVER m) AS share_after
    FROM bins
    WINDOW m AS (PARTITION BY measure_name)
)
SELECT measure_name,
       coalesce(sum(n_before), 0)::BIGINT AS before_count,
       coalesce(sum(n_after), 0)::BIGINT AS after_count,
       sum(sum_before) / sum(n_before) AS before_mean,
       sum(sum_after) / sum(n_after) AS after_mean,
       coalesce(sum((share_after - share_before) * ln(share_after / share_before)), 0)
           AS stability_index
FROM (SELECT rule_name AS measure_name FROM ${rule_names} WHERE is_summed UNION SELECT 'score')
LEFT JOIN shares USING (measure_name)
GROUP BY measure_name
