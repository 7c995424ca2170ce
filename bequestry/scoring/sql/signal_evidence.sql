SELECT account_id, rule_name, arg_min(worth, record_id) AS points,
       count(*) AS record_count, min(record_id) AS first_record_id
FROM ${qualifying_records}
SEMI JOIN ${extract_households} USING (account_id)
GROUP BY ALL
