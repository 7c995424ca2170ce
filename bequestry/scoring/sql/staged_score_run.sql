SELECT account_id, score, score_all_rules FROM ${score_components}
