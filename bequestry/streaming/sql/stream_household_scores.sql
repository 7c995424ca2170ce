SELECT account_id, score, last_update_id
FROM ${updated_points} JOIN ${account_snapshot_merge} USING (account_id)
