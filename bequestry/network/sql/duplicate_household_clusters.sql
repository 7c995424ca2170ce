WITH RECURSIVE households AS (SELECT account_id FROM ${extract_households}),
keys AS (
    SELECT * FROM (
        SELECT account_id, lower(trim(email, ' ')) AS key FROM contacts WHERE contains(email, '@')
        UNION
        SELECT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
        FROM contacts WHERE length(digits) = 10
    ) SEMI JOIN households USING (account_id)
    QUALIFY count(*) OVER (PARTITION BY key) <= 5
),
links AS (SELECT x.account_id AS a, y.account_id AS b FROM keys AS x JOIN keys AS y USING (key)),
reach AS (
    SELECT account_id, account_id AS other FROM households
    UNION
    SELECT account_id, b FROM reach JOIN links ON a = other
)
SELECT account_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY account_id
