SELECT account_id,
       max(if(rule_name = 'planned_gift', points, 0)) AS points_planned_gift,
       max(if(rule_name = 'stock_gift', points, 0)) AS points_stock_gift,
       max(if(rule_name = 'daf_gift', points, 0)) AS points_daf_gift,
       min(created_at) AS first_signal_at
FROM ${qualifying_opportunities}
WHERE account_id IS NOT NULL
GROUP BY account_id
