-- Accounts with a gift from a donor-advised fund, at any stage and amount.
SELECT DISTINCT account_id
FROM opportunities
WHERE gift_type COLLATE UTF8_LCASE_RTRIM = 'donor advised fund'
