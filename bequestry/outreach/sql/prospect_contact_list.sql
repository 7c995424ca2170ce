WITH options AS (
    SELECT *,
           CASE WHEN contains(email, '@')
                     AND count(DISTINCT account_id) OVER (PARTITION BY email) <= 5 THEN 1
                WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
                     AND count(DISTINCT account_id) OVER (PARTITION BY phone) <= 5 THEN 2
                WHEN trim(mailing_street, ' ') <> '' THEN 3
                ELSE 4 END AS preference
    FROM contacts
),
chosen AS (
    SELECT DISTINCT ON (account_id) *
    FROM options
    WHERE lower(rtrim(mailing_country, ' ')) IN ('united states', 'canada')
    ORDER BY preference, contact_id
)
SELECT account_id, score, contact_id,
       coalesce(['email', 'phone', 'mail'][preference], 'none') AS channel,
       [email, phone, mailing_street][preference] AS reach_at
FROM ${score_total} LEFT JOIN chosen USING (account_id)
WHERE score >= 30
