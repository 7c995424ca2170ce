SELECT account_id, points_survey_intent FROM ${score_components}
