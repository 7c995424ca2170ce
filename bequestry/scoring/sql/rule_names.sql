SELECT unnest(['donor_status', 'partner_status', 'giving_streak', 'recent_giving', 'early_donor',
               'family_foundation', 'giving_years', 'board_member', 'alumni', 'planned_gift',
               'stock_gift', 'daf_gift']) AS rule_name, true AS is_summed
UNION ALL
SELECT unnest(['survey_intent', 'business_owner', 'volunteer']), false
