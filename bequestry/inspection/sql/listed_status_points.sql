SELECT account_id, rolling_status,
       CASE rolling_status WHEN 'Active' THEN 5 WHEN 'Lapsed' THEN 3 END AS points
FROM accounts
