SELECT account_id, 7 AS points_stock_gift FROM ${extract_stock_donors}
