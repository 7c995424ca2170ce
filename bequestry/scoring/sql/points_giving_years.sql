SELECT account_id, points_giving_years FROM ${score_components}
