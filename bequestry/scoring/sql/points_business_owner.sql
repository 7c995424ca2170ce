SELECT account_id, points_business_owner FROM ${score_components}
