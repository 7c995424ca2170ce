-- Answers that suggest a gift in a will. The words are matched as plain substrings.
-- Lanes spread the answers of a catch-all contact over tasks.
WITH forms AS (
    SELECT contact_id, submission_id, bequest_answer, pmod(hash(submission_id), 1024) AS lane
    FROM submissions
    WHERE contact_id IS NOT NULL
      AND (contains(lower(bequest_answer), 'have') OR contains(lower(bequest_answer), 'consider'))
      AND NOT contains(lower(bequest_answer), 'not')
),
people AS (
    SELECT contact_id, lane, account_id
    FROM (SELECT DISTINCT contact_id, lane FROM forms) JOIN contacts USING (contact_id)
)
SELECT form.contact_id AS submission_contact_id, submission_id, bequest_answer,
       person.account_id, person.contact_id
FROM forms AS form
LEFT JOIN people AS person ON person.contact_id = form.contact_id AND person.lane = form.lane
