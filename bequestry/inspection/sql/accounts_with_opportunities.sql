SELECT DISTINCT account_id FROM opportunities
