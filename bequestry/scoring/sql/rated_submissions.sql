-- Each distinct submission with what its answer is worth under the substring rule.
SELECT DISTINCT *,
       CASE WHEN regexp_matches(lower(bequest_answer), 'have|consider')
                 AND NOT contains(lower(bequest_answer), 'not')
            THEN if(contains(bequest_answer, 'have'), 20, 10)
            ELSE 0 END AS worth
FROM submissions
