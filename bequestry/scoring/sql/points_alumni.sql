SELECT account_id, points_alumni FROM ${score_components}
