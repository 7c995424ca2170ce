SELECT account_id, consecutive_years, try_cast(trunc(consecutive_years) AS INT) AS whole_years
FROM accounts
