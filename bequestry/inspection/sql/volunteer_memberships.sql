SELECT membership_id, contact_id, program_name
FROM memberships JOIN programs USING (program_id)
WHERE program_name ILIKE '%volunteer%'
