SELECT account_id, account_type FROM accounts WHERE lower(rtrim(account_type, ' ')) = 'household'
