WITH RECURSIVE belonging AS MATERIALIZED ${household_organizations},
reached(account_id, hops, introducer_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id
    FROM ${extract_board_members} SEMI JOIN ${extract_households} USING (account_id)
    UNION ALL
    SELECT there.account_id, min(hops) + 1, min(introducer_id)
    FROM reached
    JOIN belonging AS here USING (account_id)
    JOIN belonging AS there USING (organization_id)
    WHERE there.account_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY there.account_id
)
SELECT account_id, hops, introducer_id
FROM ${extract_households} LEFT JOIN reached USING (account_id)
