WITH worded AS (
    SELECT *, regexp_extract_all(replace(lower(bequest_answer), chr(8217), ''''), '[a-z'']+')
        AS words
    FROM ${rated_submissions}
)
SELECT worth AS substring_points,
       CASE WHEN len([w FOR w IN words IF w IN ('no', 'not', 'cannot') OR suffix(w, 'n''t')]) > 0
                THEN 0
            WHEN list_contains(words, 'have') THEN 20
            WHEN list_has_any(words, ['consider', 'considering']) THEN 10
            ELSE 0 END AS word_points,
       reviewed_intent, count(*) AS submission_count, min(submission_id) AS example_id
FROM worded
GROUP BY 1, 2, 3
