SELECT rule_name,
       CASE WHEN contact_missing THEN 'no_contact'
            WHEN record.account_id IS NULL THEN 'no_account'
            WHEN account.account_id IS NULL THEN 'unknown_account'
            WHEN lower(rtrim(account_type, ' ')) IS DISTINCT FROM 'household' THEN 'not_household'
            WHEN lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca') THEN 'scored'
            ELSE 'other_country' END AS outcome,
       count(*) AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_name) AS rule_share
FROM ${qualifying_records} AS record
LEFT JOIN accounts AS account ON account.account_id = record.account_id
GROUP BY rule_name, outcome
