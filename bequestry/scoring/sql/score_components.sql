WITH points AS (
    SELECT summed.* EXCLUDE (score),
           coalesce(intent.points, 0) AS points_survey_intent,
           if(account_id IN ${extract_business_owners}, 10, 0) AS points_business_owner,
           if(account_id IN (SELECT account_id FROM ${extract_volunteers}), 5, 0)
               AS points_volunteer,
           score
    FROM ${summed_points} AS summed
    LEFT JOIN ${survey_intent_points} AS intent USING (account_id)
)
SELECT *, list_sum([*COLUMNS('^points_')])::INT AS score_all_rules FROM points
