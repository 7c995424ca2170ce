SELECT account_id, consecutive_years FROM accounts WHERE consecutive_years BETWEEN 8 AND 10
