-- The scored population.
SELECT *
FROM accounts
WHERE account_type COLLATE UTF8_LCASE_RTRIM = 'household'
  AND billing_country_code COLLATE UTF8_LCASE_RTRIM IN ('us', 'ca')
