SELECT * EXCLUDE (phone, email, mailing_street) FROM contacts
