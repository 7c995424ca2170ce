SELECT account_id, partner_status, points_partner_status AS points
FROM accounts JOIN ${account_history_points} USING (account_id)
