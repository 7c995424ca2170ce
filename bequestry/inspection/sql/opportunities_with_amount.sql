SELECT opportunity_id, amount FROM opportunities WHERE amount > 0
