SELECT account_id, points_daf_gift FROM ${score_components}
