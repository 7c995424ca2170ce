SELECT account_id, score, points_planned_gift,
       upper(trim(billing_country_code, ' ')) AS country_code,
       coalesce(nullif(upper(trim(billing_state_code, ' ')), ''), 'UNKNOWN') AS state_code,
       coalesce(nullif(upper(trim(billing_postal_code, ' '))[:3], ''), 'UNKNOWN') AS postal_area
FROM ${summed_points} JOIN accounts USING (account_id)
