-- The scored population.
SELECT *
FROM accounts
WHERE lower(trim(TRAILING ' ' FROM account_type)) = 'household'
  AND lower(trim(TRAILING ' ' FROM billing_country_code)) IN ('us', 'ca')
