SELECT accounts.* REPLACE (estimated_years AS years_donated), recent_years
FROM accounts JOIN ${account_history_points} USING (account_id)
