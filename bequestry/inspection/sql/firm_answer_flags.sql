SELECT submission_id, bequest_answer, contains(bequest_answer, 'have') AS is_firm FROM submissions
