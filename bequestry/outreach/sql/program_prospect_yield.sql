WITH members AS (
    SELECT program_id, account_id, count(DISTINCT contact_id) AS people
    FROM memberships JOIN contacts USING (contact_id)
    GROUP BY ALL
)
SELECT program_id, program_name, coalesce(sum(people), 0)::BIGINT AS member_count,
       count(score) AS household_count, count(*) FILTER (score >= 30) AS prospect_count,
       count(*) FILTER (points_planned_gift > 0) AS planned_gift_count, avg(score) AS mean_score
FROM programs
LEFT JOIN members USING (program_id)
LEFT JOIN ${summed_points} USING (account_id)
GROUP BY program_id, program_name
