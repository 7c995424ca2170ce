SELECT contact_id, account_id, mailing_street AS street, mailing_city AS city,
       mailing_state AS state, mailing_postal_code AS postal_code, mailing_country AS country
FROM contacts
