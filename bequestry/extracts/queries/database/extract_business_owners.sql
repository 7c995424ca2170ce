-- One row per person whose business-owner field says anything but unknown.
SELECT account_id
FROM contacts
WHERE LOWER(RTRIM(business_owner)) <> 'unknown'
