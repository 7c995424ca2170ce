SELECT account_id, points_giving_streak FROM ${score_components}
