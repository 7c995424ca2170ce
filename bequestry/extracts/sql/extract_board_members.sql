-- Former board members of the default charity.
SELECT seat.contact_id AS affiliation_contact_id, person.contact_id, person.account_id
FROM affiliations AS seat
LEFT JOIN contacts AS person ON person.contact_id = seat.contact_id
WHERE seat.organization_id = 'acc000000000001AAA'
  AND seat.record_type_id = 'rty000000000001AAA'
  AND lower(trim(TRAILING ' ' FROM seat.title)) = 'board member'
  AND lower(trim(TRAILING ' ' FROM seat.affiliation_status)) = 'former'
