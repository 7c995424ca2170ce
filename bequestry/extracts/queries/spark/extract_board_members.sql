-- The charity's former board members. Lanes spread the seats of a catch-all contact over tasks.
WITH seats AS (
    SELECT contact_id, pmod(hash(affiliation_id), 1024) AS lane
    FROM affiliations
    LEFT SEMI JOIN charity
        ON affiliations.organization_id = charity.organization_id
        AND affiliations.record_type_id = charity.board_record_type_id
    WHERE title COLLATE UTF8_LCASE_RTRIM = 'board member'
      AND affiliation_status COLLATE UTF8_LCASE_RTRIM = 'former'
),
people AS (
    SELECT contact_id, lane, account_id
    FROM (SELECT DISTINCT contact_id, lane FROM seats) JOIN contacts USING (contact_id)
)
SELECT seat.contact_id AS affiliation_contact_id, person.contact_id, person.account_id
FROM seats AS seat
LEFT JOIN people AS person ON person.contact_id = seat.contact_id AND person.lane = seat.lane
