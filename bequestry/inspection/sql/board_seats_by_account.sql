SELECT records.account_id, count(DISTINCT contact_id) AS board_members,
       count(DISTINCT record_id) AS seat_count
FROM ${qualifying_records} AS records JOIN affiliations ON affiliation_id = record_id
WHERE rule_name = 'board_member' AND NOT contact_missing
GROUP BY ALL
