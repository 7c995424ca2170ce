SELECT account_id, count(*) AS answer_count,
       coalesce(arg_min(worth, submission_id) FILTER (worth > 0), 0) AS points,
       max(submitted_at) AS latest_at,
       last(worth ORDER BY submitted_at, submission_id) AS latest_points,
       latest_points < points AS cooled
FROM ${rated_submissions} JOIN contacts USING (contact_id)
WHERE bequest_answer IS NOT NULL AND account_id IS NOT NULL
GROUP BY account_id
