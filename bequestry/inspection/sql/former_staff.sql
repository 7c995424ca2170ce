SELECT contact_id, alumni FROM contacts WHERE alumni = 'Yes'
