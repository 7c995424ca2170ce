SELECT * FROM ${extract_contacts}
