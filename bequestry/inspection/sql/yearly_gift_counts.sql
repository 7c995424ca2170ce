SELECT account_id,
       CASE WHEN NOT isnan(COLUMNS('^gifts_year_')) THEN COLUMNS('^gifts_year_') ELSE 0 END
FROM accounts
