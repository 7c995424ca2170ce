SELECT membership_id, program_name, (program_name ILIKE '%volunteer%') IS TRUE AS is_volunteering
FROM memberships LEFT JOIN programs USING (program_id)
