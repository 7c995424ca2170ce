WITH counts AS (
    SELECT score - points_planned_gift AS base_score, count(*) AS household_count,
           count(*) FILTER (points_planned_gift > 0) AS positive_count
    FROM ${summed_points}
    GROUP BY ALL
),
pairs AS (
    SELECT sum(p.positive_count * (n.household_count - n.positive_count)
               * if(p.base_score = n.base_score, 0.5, 1)) AS won
    FROM counts AS p JOIN counts AS n ON p.base_score >= n.base_score
)
SELECT *, sum(household_count) OVER down / sum(household_count) OVER () AS share_reached,
       sum(positive_count) OVER down / nullif(sum(positive_count) OVER (), 0) AS recall,
       recall / share_reached AS lift,
       (SELECT won FROM pairs)
           / nullif(sum(positive_count) OVER () * sum(household_count - positive_count) OVER (), 0)
           AS auc
FROM counts
WINDOW down AS (ORDER BY base_score DESC)
