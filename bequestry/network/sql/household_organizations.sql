SELECT DISTINCT account_id, organization_id
FROM affiliations
JOIN contacts USING (contact_id)
SEMI JOIN ${extract_households} USING (account_id)
WHERE organization_id <> 'acc000000000001AAA'
