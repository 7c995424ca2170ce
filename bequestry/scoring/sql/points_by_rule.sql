-- One row per household and rule.
SELECT account_id, score, has_planned_gift, replace(name, 'points_', '') AS rule_name, points,
       rule_name NOT IN ('survey_intent', 'business_owner', 'volunteer') AS is_summed
FROM (SELECT *, points_planned_gift <> 0 AS has_planned_gift FROM ${score_components})
UNPIVOT (points FOR name IN (COLUMNS('^points_')))
