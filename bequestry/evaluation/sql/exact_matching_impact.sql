WITH compared AS (
    SELECT account_id, score,
           CASE WHEN account_type = 'Household' AND billing_country_code IN ('US', 'CA') THEN
               history_points
               + if(account_id IN (
                     SELECT account_id FROM affiliations JOIN contacts USING (contact_id)
                     WHERE organization_id = 'acc000000000001AAA'
                       AND record_type_id = 'rty000000000001AAA'
                       AND title = 'Board Member' AND affiliation_status = 'Former'), 5, 0)
               + if(account_id IN (
                     SELECT account_id FROM contacts
                     WHERE alumni = 'Yes' AND mailing_country IN ('United States', 'Canada')), 5, 0)
               + if(account_id IN (
                     SELECT account_id FROM opportunities
                     WHERE gift_type = 'Planned Gift' AND amount > 0 AND stage_name NOT IN (
                         'Withdrawn', 'Closed Lost', 'Closed Won', 'Pledge Completed',
                         'Contractual Posted', 'refunded', 'voided', 'To Be Deleted')), 25, 0)
               + if(account_id IN (
                     SELECT account_id FROM opportunities WHERE gift_type = 'Stock Gift'), 7, 0)
               + if(account_id IN (
                     SELECT account_id FROM opportunities
                     WHERE gift_type = 'Donor Advised Fund'), 10, 0)
           END AS exact_score
    FROM ${score_total}
    JOIN accounts USING (account_id)
    JOIN ${account_history_points} USING (account_id)
)
SELECT *, CASE WHEN exact_score IS NULL THEN 'dropped'
               WHEN exact_score < score THEN 'lower'
               ELSE 'higher' END AS effect
FROM compared
WHERE exact_score IS DISTINCT FROM score
