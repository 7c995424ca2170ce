WITH versions AS MATERIALIZED (
    SELECT row_number() OVER ()::VARCHAR AS version_id, *
    FROM (SELECT * FROM accounts
          UNION ALL BY NAME
          (SELECT DISTINCT ON (account_id, changed_at) *
           FROM account_updates ORDER BY update_id DESC))
),
own AS (
    WITH accounts AS (
        SELECT * REPLACE (version_id AS account_id)
        FROM versions
        WHERE change_type IS DISTINCT FROM 'delete')
    SELECT account_id AS version_id, history_points
    FROM ${account_history_points} SEMI JOIN ${extract_households} USING (account_id)
),
related AS (
    SELECT account_id, sum(worth) AS points
    FROM (SELECT DISTINCT account_id, rule_name, worth FROM ${qualifying_records})
    WHERE rule_name NOT IN ('survey_intent', 'business_owner', 'volunteer')
    GROUP BY account_id
),
changes AS (
    SELECT account_id, changed_at AS valid_from,
           (history_points + coalesce(points, 0))::INT AS score
    FROM versions LEFT JOIN own USING (version_id) LEFT JOIN related USING (account_id)
    QUALIFY score IS DISTINCT FROM
            lag(score) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
        AS valid_to
    FROM changes
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)::INT
           AS period_number,
       score, valid_from, valid_to
FROM periods
WHERE score IS NOT NULL
