SELECT DISTINCT ON (contact_id) * FROM submissions ORDER BY submission_id
