SELECT account_id, points_volunteer FROM ${score_components}
