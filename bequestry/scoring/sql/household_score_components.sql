SELECT * FROM ${score_components}
