WITH placed AS (
    SELECT *, ceil(count(*) OVER (PARTITION BY rule_name) / 10) AS size,
           row_number() OVER (PARTITION BY rule_name ORDER BY score DESC, account_id) <= size
               AS was_listed,
           row_number() OVER (PARTITION BY rule_name ORDER BY score - points DESC, account_id)
               <= size AS is_listed
    FROM ${points_by_rule}
)
SELECT rule_name, count(*) FILTER (points <> 0) AS households_changed,
       count(*) FILTER (is_listed) AS shortlist_size,
       count(*) FILTER (is_listed AND was_listed) AS shortlist_kept,
       min(score - points) FILTER (is_listed) AS cutoff_score
FROM ${rule_names} AS names LEFT JOIN placed USING (rule_name)
WHERE names.is_summed
GROUP BY rule_name
