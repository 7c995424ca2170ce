SELECT account_id, billing_country_code
FROM accounts
WHERE upper(rtrim(billing_country_code, ' ')) IN ('US', 'CA')
