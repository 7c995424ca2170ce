SELECT account_id, points_family_foundation FROM ${score_components}
