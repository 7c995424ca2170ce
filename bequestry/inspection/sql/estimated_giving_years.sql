SELECT account_id, years_donated, (length(years_donated) + 1) / 5 AS estimated_years FROM accounts
