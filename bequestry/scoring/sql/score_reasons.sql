WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY points DESC, rule_name) AS place
    FROM ${points_by_rule}
    WHERE is_summed
)
SELECT account_id, score,
       min(rule_name) FILTER (place = 1 AND points > 0) AS reason_1,
       min(rule_name) FILTER (place = 2 AND points > 0) AS reason_2,
       min(rule_name) FILTER (place = 3 AND points > 0) AS reason_3,
       sum(if(place <= 3 AND points > 0, points, 0))::INT AS reason_points,
       sum(if(rule_name = 'family_foundation', points, 0))::INT AS penalty_points,
       sum(if(place > 3 AND points > 0, points, 0))::INT AS other_points
FROM ranked
GROUP BY ALL
