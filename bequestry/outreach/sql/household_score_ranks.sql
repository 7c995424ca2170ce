SELECT account_id, score,
       rank() OVER (ORDER BY score DESC) AS score_rank,
       row_number() OVER (ORDER BY score DESC, account_id) AS list_position,
       (1 + 10 * (list_position - 1) // count(*) OVER ())::INT AS decile,
       cume_dist() OVER (ORDER BY score) AS share_at_or_below
FROM ${score_total}
