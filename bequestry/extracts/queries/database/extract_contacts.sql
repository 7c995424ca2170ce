-- People with a US or Canadian mailing address.
SELECT account_id, contact_id, phone, email, alumni, prayer_partner,
       mailing_street, mailing_city, mailing_state, mailing_postal_code, mailing_country
FROM contacts
WHERE LOWER(RTRIM(mailing_country)) IN ('united states', 'canada')
