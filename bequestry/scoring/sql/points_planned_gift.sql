SELECT account_id, points_planned_gift FROM ${score_components}
