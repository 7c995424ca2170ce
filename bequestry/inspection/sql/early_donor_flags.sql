SELECT account_id, first_close_date, (year(first_close_date) <= 2004) IS TRUE AS is_early_donor
FROM accounts
