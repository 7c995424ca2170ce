-- The scored population.
SELECT *
FROM accounts
WHERE LOWER(RTRIM(account_type)) = 'household'
  AND LOWER(RTRIM(billing_country_code)) IN ('us', 'ca')
