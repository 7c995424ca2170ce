WITH answers AS (
    SELECT DISTINCT account_id, submission_id AS id,
           if(contains(bequest_answer, 'have'), 20, 10) AS worth
    FROM ${extract_survey_responses}
    WHERE account_id IS NOT NULL
)
SELECT account_id, min(id) AS submission_id, arg_min(worth, id) AS points,
       count(*) AS answer_count, count(DISTINCT worth) > 1 AS order_matters
FROM answers
GROUP BY account_id
