-- Every membership, also where its program or its contact is unknown.
-- Lanes spread the memberships of a catch-all contact, and those of none, over tasks.
WITH members AS (
    SELECT contact_id, member_role, start_date, end_date,
           membership.program_id AS member_program_id, program_name, program_type, record_type_id,
           program.program_id, pmod(hash(membership_id), 1024) AS lane
    FROM memberships AS membership
    LEFT JOIN programs AS program ON program.program_id = membership.program_id
),
people AS (
    SELECT contact_id, lane, account_id
    FROM (SELECT DISTINCT contact_id, lane FROM members) JOIN contacts USING (contact_id)
)
SELECT member.contact_id AS member_contact_id, member.* EXCEPT (contact_id, lane),
       person.contact_id, person.account_id
FROM members AS member
LEFT JOIN people AS person ON person.contact_id = member.contact_id AND person.lane = member.lane
