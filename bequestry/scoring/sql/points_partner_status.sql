SELECT account_id, points_partner_status FROM ${score_components}
