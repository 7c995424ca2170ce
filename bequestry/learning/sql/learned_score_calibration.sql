-- Isotonic regression by its max-min formula over all runs of scores around each score.
WITH counts AS (
    SELECT base_score, household_count, positive_count,
           sum(household_count) OVER up AS households, sum(positive_count) OVER up AS positives
    FROM ${score_gains_table}
    WINDOW up AS (ORDER BY base_score)
),
from_each_start AS (
    SELECT here.base_score, here.household_count, here.positive_count,
           min((high.positives - low.positives + low.positive_count)
               / (high.households - low.households + low.household_count)) AS rate
    FROM counts AS here
    JOIN counts AS low ON low.base_score <= here.base_score
    JOIN counts AS high ON high.base_score >= here.base_score
    GROUP BY here.base_score, here.household_count, here.positive_count, low.base_score
)
SELECT base_score, household_count, positive_count, max(rate) AS probability
FROM from_each_start
GROUP BY ALL
