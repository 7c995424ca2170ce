SELECT DISTINCT *, year(close_date)::INT AS gift_year
FROM opportunities
WHERE lower(rtrim(stage_name, ' ')) = 'closed won'
  AND account_id IS NOT NULL
  AND close_date <= DATE '2024-12-31'
