-- The twelve rules and the score on the accounts as the update feed leaves them.
WITH merged AS ${account_snapshot_merge}
SELECT * FROM (WITH accounts AS (SELECT * FROM merged) SELECT * FROM ${summed_points})
