SELECT account_id, consecutive_years, points_giving_streak AS points
FROM accounts JOIN ${account_history_points} USING (account_id)
