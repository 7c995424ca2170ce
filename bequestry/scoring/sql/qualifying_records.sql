-- Each distinct record that meets a rule, whoever it belongs to.
WITH of_contacts(rule_name, record_id, contact_id, worth) AS (
    SELECT 'board_member', affiliation_id, contact_id, 5
    FROM affiliations
    WHERE organization_id = 'acc000000000001AAA' AND record_type_id = 'rty000000000001AAA'
      AND lower(rtrim(title, ' ')) = 'board member'
      AND lower(rtrim(affiliation_status, ' ')) = 'former'
    UNION SELECT 'alumni', contact_id, contact_id, 5 FROM ${cohort_alumni}
    UNION SELECT 'business_owner', contact_id, contact_id, 10
          FROM contacts WHERE lower(rtrim(business_owner, ' ')) <> 'unknown'
    UNION SELECT 'survey_intent', submission_id, contact_id, worth
          FROM ${rated_submissions} WHERE worth > 0
    UNION SELECT 'volunteer', membership_id, contact_id, 5
          FROM memberships JOIN programs USING (program_id) WHERE program_name ILIKE '%volunteer%'
)
SELECT rule_name, record_id, worth, account_id, person.contact_id IS NULL AS contact_missing
FROM of_contacts
LEFT JOIN contacts AS person ON person.contact_id = of_contacts.contact_id
UNION ALL
SELECT rule_name, opportunity_id, points, account_id, false FROM ${qualifying_opportunities}
