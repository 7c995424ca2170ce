WITH points AS (
    SELECT own.* EXCLUDE (recent_years, estimated_years, history_points),
           if(account_id IN (SELECT account_id FROM ${extract_board_members}), 5, 0)
               AS points_board_member,
           if(account_id IN (SELECT account_id FROM ${cohort_alumni}), 5, 0) AS points_alumni,
           if(account_id IN ${extract_planned_gifts}, 25, 0) AS points_planned_gift,
           if(account_id IN ${extract_stock_donors}, 7, 0) AS points_stock_gift,
           if(account_id IN ${extract_daf_donors}, 10, 0) AS points_daf_gift
    FROM ${account_history_points} AS own
    SEMI JOIN ${extract_households} USING (account_id)
)
SELECT *, list_sum([*COLUMNS('^points_')])::INT AS score FROM points
