-- The charity's former board members. The job fills in the charity's two ids.
-- Many databases ignore trailing spaces when they compare, so ids are compared with a dot after them.
SELECT seat.contact_id AS affiliation_contact_id, person.contact_id, person.account_id
FROM affiliations AS seat
LEFT JOIN contacts AS person
    ON person.contact_id = seat.contact_id AND person.contact_id || '.' = seat.contact_id || '.'
WHERE seat.organization_id || '.' = $organization_id || '.'
  AND seat.record_type_id || '.' = $board_record_type_id || '.'
  AND LOWER(RTRIM(seat.title)) = 'board member'
  AND LOWER(RTRIM(seat.affiliation_status)) = 'former'
