-- Accounts with a gift of stock, at any stage and amount.
SELECT DISTINCT account_id
FROM opportunities
WHERE gift_type COLLATE UTF8_LCASE_RTRIM = 'stock gift'
