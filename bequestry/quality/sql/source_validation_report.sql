WITH counted AS (
    SELECT 'accounts' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(*) FILTER (consecutive_years < 0 OR NOT isfinite(consecutive_years)
                            OR consecutive_years <> floor(consecutive_years)) AS odd_streak
    FROM accounts AS t
    UNION ALL BY NAME
    SELECT 'contacts' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(*) - count(t.account_id) AS account_id_null,
           count(t.account_id) - count(a.account_id) AS account_id_orphan
    FROM contacts AS t LEFT JOIN accounts AS a ON a.account_id = t.account_id
    UNION ALL BY NAME
    SELECT 'opportunities' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(*) - count(t.account_id) AS account_id_null,
           count(t.account_id) - count(a.account_id) AS account_id_orphan
    FROM opportunities AS t LEFT JOIN accounts AS a ON a.account_id = t.account_id
    UNION ALL BY NAME
    SELECT 'affiliations' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(*) - count(organization_id) AS organization_id_null,
           count(organization_id) - count(a.account_id) AS organization_id_orphan,
           count(*) - count(t.contact_id) AS contact_id_null,
           count(t.contact_id) - count(c.contact_id) AS contact_id_orphan
    FROM affiliations AS t
    LEFT JOIN accounts AS a ON a.account_id = t.organization_id
    LEFT JOIN contacts AS c ON c.contact_id = t.contact_id
    UNION ALL BY NAME
    SELECT 'programs' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row
    FROM programs AS t
    UNION ALL BY NAME
    SELECT 'memberships' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(*) - count(t.contact_id) AS contact_id_null,
           count(t.contact_id) - count(c.contact_id) AS contact_id_orphan,
           count(*) - count(t.program_id) AS program_id_null,
           count(t.program_id) - count(p.program_id) AS program_id_orphan,
           count(*) FILTER (end_date < start_date) AS ends_before_start
    FROM memberships AS t
    LEFT JOIN contacts AS c ON c.contact_id = t.contact_id
    LEFT JOIN programs AS p ON p.program_id = t.program_id
    UNION ALL BY NAME
    SELECT 'submissions' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(*) - count(t.contact_id) AS contact_id_null,
           count(t.contact_id) - count(c.contact_id) AS contact_id_orphan
    FROM submissions AS t LEFT JOIN contacts AS c ON c.contact_id = t.contact_id
)
SELECT table_name, check_name, checked_rows, failed_rows
FROM counted UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
