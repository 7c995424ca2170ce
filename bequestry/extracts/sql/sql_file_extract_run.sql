WITH delivered(extract_name, ids) AS (
    SELECT 'extract_contacts', list(account_id) FROM ${extract_contacts}
    UNION ALL SELECT 'extract_households', list(account_id) FROM ${extract_households}
    UNION ALL SELECT 'extract_board_members', list(account_id) FROM ${extract_board_members}
    UNION ALL SELECT 'extract_programs', list(account_id) FROM ${extract_programs}
    UNION ALL SELECT 'extract_daf_donors', list(account_id) FROM ${extract_daf_donors}
    UNION ALL SELECT 'extract_stock_donors', list(account_id) FROM ${extract_stock_donors}
    UNION ALL SELECT 'extract_planned_gifts', list(account_id) FROM ${extract_planned_gifts}
    UNION ALL SELECT 'extract_survey_responses', list(account_id) FROM ${extract_survey_responses}
    UNION ALL SELECT 'extract_business_owners', list(account_id) FROM ${extract_business_owners}
)
SELECT extract_name,
       coalesce(len(ids), 0) AS row_count,
       coalesce(len(ids) - list_count(ids), 0) AS null_account_rows,
       coalesce(len(list_distinct(ids)), 0) AS account_count
FROM delivered
