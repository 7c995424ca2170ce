-- Accounts with a gift from a donor-advised fund, at any stage and amount.
-- Many databases ignore trailing spaces when they compare, so ids are compared with a dot after them.
SELECT account_id
FROM (
    SELECT DISTINCT account_id, account_id || '.' AS exact_id
    FROM opportunities
    WHERE LOWER(RTRIM(gift_type)) = 'donor advised fund'
) AS givers
