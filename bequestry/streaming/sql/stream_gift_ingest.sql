SELECT DISTINCT opportunity_id, account_id, gift_type, stage_name, amount, close_date,
       CASE WHEN account_id IS NULL THEN 'no_account'
            WHEN account_id IN (SELECT account_id FROM accounts) THEN 'accepted'
            ELSE 'unknown_account' END AS ingest_status,
       loaded_at > created_at + INTERVAL 24 HOUR AS is_late
FROM opportunities
