SELECT account_id, account_type,
       max(if(rule_name = 'board_member', worth, 0)) AS points_board_member,
       max(if(rule_name = 'alumni', worth, 0)) AS points_alumni,
       max(if(rule_name = 'planned_gift', worth, 0)) AS points_planned_gift,
       max(if(rule_name = 'stock_gift', worth, 0)) AS points_stock_gift,
       max(if(rule_name = 'daf_gift', worth, 0)) AS points_daf_gift,
       coalesce(arg_min(worth, record_id) FILTER (rule_name = 'survey_intent'), 0)
           AS points_survey_intent,
       max(if(rule_name = 'business_owner', worth, 0)) AS points_business_owner,
       max(if(rule_name = 'volunteer', worth, 0)) AS points_volunteer
FROM accounts LEFT JOIN ${qualifying_records} USING (account_id)
GROUP BY ALL
