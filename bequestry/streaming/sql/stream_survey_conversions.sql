SELECT DISTINCT submission_id, opportunity_id, account_id,
       ((epoch_us(created_at) - epoch_us(submitted_at)) // 86400000000)::INT AS days_to_gift
FROM ${rated_submissions}
JOIN contacts USING (contact_id)
JOIN opportunities USING (account_id)
WHERE worth > 0
  AND lower(rtrim(gift_type, ' ')) = 'planned gift'
  AND created_at BETWEEN submitted_at AND submitted_at + INTERVAL 180 DAY
