SELECT created_at::DATE AS entry_day,
       CASE lower(rtrim(gift_type, ' '))
           WHEN 'planned gift' THEN 'planned_gift'
           WHEN 'stock gift' THEN 'stock_gift'
           WHEN 'donor advised fund' THEN 'daf_gift'
           ELSE 'other' END AS gift_class,
       count(*) AS opportunity_count,
       coalesce(sum(amount) FILTER (lower(rtrim(stage_name, ' ')) = 'closed won'), 0) AS won_amount,
       count(*) FILTER (loaded_at > created_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM opportunities)
GROUP BY ALL
