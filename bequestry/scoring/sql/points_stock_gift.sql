SELECT account_id, points_stock_gift FROM ${score_components}
