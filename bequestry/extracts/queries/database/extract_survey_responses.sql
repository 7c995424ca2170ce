-- Answers that suggest a gift in a will. The words are matched as plain substrings.
-- Many databases ignore trailing spaces when they compare, so ids are compared with a dot after them.
SELECT form.contact_id AS submission_contact_id, submission_id, bequest_answer,
       person.account_id, person.contact_id
FROM submissions AS form
LEFT JOIN contacts AS person
    ON person.contact_id = form.contact_id AND person.contact_id || '.' = form.contact_id || '.'
WHERE form.contact_id IS NOT NULL
  AND (LOWER(bequest_answer) LIKE '%have%' OR LOWER(bequest_answer) LIKE '%consider%')
  AND LOWER(bequest_answer) NOT LIKE '%not%'
