SELECT account_id, family_foundation
FROM accounts
WHERE family_foundation IS NOT NULL AND partner_status IS NULL
