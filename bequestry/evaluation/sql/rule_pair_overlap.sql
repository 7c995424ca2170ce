WITH earned AS ${points_by_rule}, names AS ${rule_names},
paired AS (
    SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, a.points AS x, b.points AS y
    FROM earned AS a JOIN earned AS b USING (account_id)
)
SELECT rule_a, rule_b, count(*) FILTER (x <> 0) AS count_a, count(*) FILTER (y <> 0) AS count_b,
       count(*) FILTER (x * y <> 0) AS count_both,
       count_both * count(x) / nullif(count_a * count_b, 0) AS lift,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.rule_name AS rule_a, b.rule_name AS rule_b
      FROM names AS a JOIN names AS b ON a.rule_name < b.rule_name)
LEFT JOIN paired USING (rule_a, rule_b)
GROUP BY rule_a, rule_b
