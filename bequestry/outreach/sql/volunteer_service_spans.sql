WITH days AS (
    SELECT account_id, contact_id, membership_id,
           start_date + unnest(range(least(end_date, DATE '2024-12-31') - start_date + 1))::INT
               AS day
    FROM memberships JOIN programs USING (program_id) JOIN contacts USING (contact_id)
    WHERE program_name ILIKE '%volunteer%' AND account_id IS NOT NULL
),
runs AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY account_id ORDER BY day)::INT AS run FROM days
)
SELECT account_id, min(day) AS span_start, max(day) AS span_end,
       count(DISTINCT day)::INT AS service_days, count(DISTINCT membership_id) AS membership_count,
       count(DISTINCT contact_id) AS contact_count, span_end = DATE '2024-12-31' AS is_current
FROM runs
GROUP BY account_id, run
