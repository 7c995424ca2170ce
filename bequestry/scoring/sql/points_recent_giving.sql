SELECT account_id, points_recent_giving FROM ${score_components}
