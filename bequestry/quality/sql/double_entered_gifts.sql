WITH gifts AS (SELECT * FROM ${received_gifts} WHERE amount > 0),
catch_alls AS (SELECT account_id FROM gifts GROUP BY account_id, gift_year HAVING count(*) > 100)
SELECT account_id, close_date, lower(rtrim(gift_type, ' ')) AS gift_type, amount,
       count(*) AS entry_count, min(opportunity_id) AS first_opportunity_id,
       max(opportunity_id) AS last_opportunity_id, is_catch_all,
       CASE WHEN is_catch_all THEN 0 ELSE sum(amount) - amount END AS surplus_amount
FROM (SELECT *, account_id IN (FROM catch_alls) AS is_catch_all FROM gifts)
GROUP BY 1, 2, 3, 4, is_catch_all
HAVING count(*) > 1
