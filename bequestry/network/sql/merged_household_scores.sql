WITH per_rule AS (
    SELECT cluster_id, cluster_size, max(score) AS best,
           if(rule_name = 'family_foundation', min(points), max(points)) AS points
    FROM ${duplicate_household_clusters} JOIN ${points_by_rule} USING (account_id)
    WHERE is_summed AND cluster_size > 1
    GROUP BY cluster_id, cluster_size, rule_name
)
SELECT cluster_id, cluster_size, max(best) AS best_member_score, sum(points)::INT AS merged_score,
       merged_score >= 30 AND best_member_score < 30 AS hidden_prospect
FROM per_rule
GROUP BY cluster_id, cluster_size
