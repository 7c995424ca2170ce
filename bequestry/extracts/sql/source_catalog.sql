SELECT 'accounts' AS table_name, 22 AS column_count, count(*) AS row_count FROM accounts
UNION ALL SELECT 'contacts', 12, count(*) FROM contacts
UNION ALL SELECT 'opportunities', 8, count(*) FROM opportunities
UNION ALL SELECT 'affiliations', 6, count(*) FROM affiliations
UNION ALL SELECT 'programs', 4, count(*) FROM programs
UNION ALL SELECT 'memberships', 6, count(*) FROM memberships
UNION ALL SELECT 'submissions', 6, count(*) FROM submissions
