-- Every membership, also where its program or its contact is unknown.
-- Many databases ignore trailing spaces when they compare, so ids are compared with a dot after them.
SELECT held.contact_id AS member_contact_id, member_role, start_date, end_date,
       held.program_id AS member_program_id, program_name, program_type, record_type_id,
       program.program_id, person.contact_id, person.account_id
FROM memberships AS held
LEFT JOIN programs AS program
    ON program.program_id = held.program_id AND program.program_id || '.' = held.program_id || '.'
LEFT JOIN contacts AS person
    ON person.contact_id = held.contact_id AND person.contact_id || '.' = held.contact_id || '.'
