SELECT account_id, recent_years FROM ${account_history_points}
