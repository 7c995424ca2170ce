SELECT affiliations.*, account_id FROM affiliations LEFT JOIN contacts USING (contact_id)
