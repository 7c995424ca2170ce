SELECT account_id, score FROM ${summed_points}
