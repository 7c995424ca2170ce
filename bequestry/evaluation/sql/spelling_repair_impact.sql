WITH stray AS (SELECT ' ' || chr(9) || chr(160) AS ends),
repaired_accounts AS (
    SELECT accounts.* REPLACE (
        trim(account_type, ends) AS account_type,
        trim(billing_country_code, ends) AS billing_country_code,
        CASE lower(trim(rolling_status, ends))
            WHEN 'active' THEN 'Active' WHEN 'lapsed' THEN 'Lapsed' END AS rolling_status,
        if(lower(trim(partner_status, ends)) = 'active', 'Active', partner_status)
            AS partner_status)
    FROM accounts, stray
),
repaired_contacts AS (
    SELECT contacts.* REPLACE (
        if(lower(trim(alumni, ends)) = 'yes', 'Yes', NULL) AS alumni,
        trim(mailing_country, ends) AS mailing_country)
    FROM contacts, stray
),
repaired_opportunities AS (
    SELECT opportunities.* REPLACE (
        trim(gift_type, ends) AS gift_type, trim(stage_name, ends) AS stage_name)
    FROM opportunities, stray
),
repaired_affiliations AS (
    SELECT affiliations.* REPLACE (
        trim(title, ends) AS title, trim(affiliation_status, ends) AS affiliation_status)
    FROM affiliations, stray
),
repaired AS (
    WITH accounts AS (SELECT * FROM repaired_accounts),
         contacts AS (SELECT * FROM repaired_contacts),
         opportunities AS (SELECT * FROM repaired_opportunities),
         affiliations AS (SELECT * FROM repaired_affiliations)
    SELECT * FROM ${score_total}
)
SELECT account_id, if(stored.score IS NULL, 'insert', 'update') AS change_kind,
       stored.score AS old_score, repaired.score AS new_score
FROM repaired LEFT JOIN ${score_total} AS stored USING (account_id)
WHERE stored.score IS DISTINCT FROM repaired.score
