-- Answers that suggest a gift in a will. The words are matched as plain substrings.
SELECT form.contact_id AS submission_contact_id, submission_id, bequest_answer,
       person.account_id, person.contact_id
FROM submissions AS form
LEFT JOIN contacts AS person ON person.contact_id = form.contact_id
WHERE form.contact_id IS NOT NULL
  AND (contains(lower(bequest_answer), 'have') OR contains(lower(bequest_answer), 'consider'))
  AND NOT contains(lower(bequest_answer), 'not')
