WITH spellings AS (
    SELECT 'accounts' AS table_name, column_name, spelling FROM accounts UNPIVOT (
        spelling FOR column_name
        IN (account_type, billing_country_code, rolling_status, partner_status))
    UNION ALL SELECT 'contacts', column_name, spelling FROM contacts UNPIVOT (
        spelling FOR column_name IN (alumni, business_owner, mailing_country))
    UNION ALL SELECT 'opportunities', column_name, spelling FROM opportunities UNPIVOT (
        spelling FOR column_name IN (gift_type, stage_name))
    UNION ALL SELECT 'affiliations', column_name, spelling FROM affiliations UNPIVOT (
        spelling FOR column_name IN (title, affiliation_status))
)
SELECT table_name, column_name, spelling, count(*) AS row_count,
       lower(trim(spelling, ' ' || chr(9) || chr(160))) AS plain_form,
       first_value(spelling) OVER (PARTITION BY table_name, column_name, plain_form
                                   ORDER BY row_count DESC, spelling) AS main_spelling
FROM spellings
GROUP BY table_name, column_name, spelling
