SELECT submission_id, bequest_answer FROM submissions WHERE bequest_answer NOT ILIKE '%not%'
