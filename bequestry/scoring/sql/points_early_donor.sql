SELECT account_id, points_early_donor FROM ${score_components}
