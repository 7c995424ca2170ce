SELECT account_id,
       CASE WHEN stored.score IS NULL THEN 'insert'
            WHEN updated.score IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       stored.score AS old_score, updated.score AS new_score
FROM ${summed_points} AS stored
FULL JOIN ${updated_points} AS updated USING (account_id)
WHERE stored.score IS DISTINCT FROM updated.score
