SELECT rule_name, points, count(*) AS household_count,
       count(*) / sum(count(*)) OVER whole AS household_share,
       count(*) FILTER (has_planned_gift) AS positive_count, avg(score) AS mean_score,
       if(rule_name = 'planned_gift', NULL,
          ln((positive_count + 0.5) / (sum(positive_count) OVER whole + 1))
          - ln((household_count - positive_count + 0.5)
               / (sum(household_count - positive_count) OVER whole + 1))) AS weight_of_evidence
FROM ${points_by_rule}
GROUP BY rule_name, points
WINDOW whole AS (PARTITION BY rule_name)
