WITH deciding AS (
    SELECT DISTINCT ON (account_id) * FROM account_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT *, NULL::BIGINT AS last_update_id FROM accounts ANTI JOIN deciding USING (account_id)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, changed_at, loaded_at), update_id
FROM deciding
WHERE change_type <> 'delete'
