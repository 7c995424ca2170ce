WITH RECURSIVE met AS (SELECT * FROM ${points_by_rule} WHERE points <> 0),
grown AS (
    SELECT account_id, score, [rule_name] AS names FROM met
    UNION ALL
    SELECT account_id, grown.score, list_append(names, rule_name)
    FROM grown JOIN met USING (account_id)
    WHERE rule_name > names[-1]
)
SELECT array_to_string(names, '+') AS rule_set, len(names)::INT AS rule_count,
       count(*) AS household_count, avg(score) AS mean_score
FROM grown
GROUP BY names
HAVING len(names) >= 2 AND 100 * count(*) >= (SELECT count(*) FROM ${extract_households})
