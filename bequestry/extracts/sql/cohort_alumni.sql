SELECT * FROM ${extract_contacts} WHERE alumni = 'Yes'
