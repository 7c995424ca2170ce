-- Every membership, also where its program or its contact is unknown.
SELECT membership.contact_id AS member_contact_id, member_role, start_date, end_date,
       membership.program_id AS member_program_id, program_name, program_type, record_type_id,
       program.program_id, person.contact_id, person.account_id
FROM memberships AS membership
LEFT JOIN programs AS program ON program.program_id = membership.program_id
LEFT JOIN contacts AS person ON person.contact_id = membership.contact_id
