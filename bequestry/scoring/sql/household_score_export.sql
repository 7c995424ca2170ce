SELECT * FROM ${score_total}
