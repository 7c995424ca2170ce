SELECT submission_id, bequest_answer
FROM submissions
WHERE regexp_matches(bequest_answer, 'have|consider', 'i')
