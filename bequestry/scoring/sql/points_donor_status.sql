SELECT account_id, points_donor_status FROM ${score_components}
