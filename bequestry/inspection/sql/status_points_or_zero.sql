SELECT account_id, rolling_status, points_donor_status AS points
FROM accounts JOIN ${account_history_points} USING (account_id)
