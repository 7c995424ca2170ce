-- The default draft has no points for planned gifts, so being blind to them does not change it.
WITH current_card AS (
    SELECT blind, account_id,
           (rank() OVER (PARTITION BY blind ORDER BY score - 25 * (blind AND planned)::INT DESC) - 1)
               * 10 // count(*) OVER (PARTITION BY blind) AS tenth
    FROM (
        SELECT *, unnest([false, true]) AS blind,
               (account_id IN ${extract_planned_gifts}) IS TRUE AS planned
        FROM ${score_total}
    )
),
draft_card AS (
    SELECT unnest([false, true]) AS blind, account_id,
           (rank() OVER (ORDER BY draft_score DESC) - 1) * 10 // count(*) OVER () AS tenth
    FROM ${configured_scorecard}
)
SELECT blind, (current_card.tenth + 1)::INT AS current_decile,
       (draft_card.tenth + 1)::INT AS draft_decile, count(*) AS account_count,
       count(*) FILTER (account_id IN ${extract_planned_gifts}) AS planned_gift_count
FROM current_card FULL JOIN draft_card USING (blind, account_id)
GROUP BY ALL
