SELECT account_id, billing_street, billing_city, billing_state_code, billing_postal_code,
       billing_country_code
FROM accounts
