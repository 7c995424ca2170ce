WITH RECURSIVE belonging AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS organizations,
           count(*) OVER (PARTITION BY organization_id) AS members,
           coalesce(account_id IN ${extract_planned_gifts}, false) AS is_seed
    FROM ${household_organizations}
),
walk AS (
    SELECT DISTINCT 0 AS step, account_id, is_seed, is_seed::DOUBLE AS affinity FROM belonging
    UNION ALL
    SELECT step + 1, account_id, is_seed, 0.85 * sum(total / members) + 0.15 * is_seed::DOUBLE
    FROM (SELECT step, organization_id, sum(affinity / organizations) AS total
          FROM walk JOIN belonging USING (account_id)
          WHERE step < 20
          GROUP BY ALL)
    JOIN belonging USING (organization_id)
    GROUP BY step, account_id, is_seed
)
SELECT account_id, is_seed, affinity FROM walk WHERE step = 20
