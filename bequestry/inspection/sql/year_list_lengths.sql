SELECT account_id, years_donated, length(years_donated)::INT AS text_length FROM accounts
