WITH refreshed AS (
    SELECT rollups.*, account_type, billing_country_code, partner_status, family_foundation
    FROM ${giving_rollup_rebuild} AS rollups JOIN accounts USING (account_id)
),
rebuilt AS (WITH accounts AS (SELECT * FROM refreshed) SELECT * FROM ${summed_points})
SELECT account_id, s.score AS stored_score, r.score AS rebuilt_score,
       r.score - s.score AS score_gap,
       concat_ws('+',
           if(s.points_donor_status <> r.points_donor_status, 'donor_status', NULL),
           if(s.points_early_donor <> r.points_early_donor, 'early_donor', NULL),
           if(s.points_giving_streak <> r.points_giving_streak, 'giving_streak', NULL),
           if(s.points_giving_years <> r.points_giving_years, 'giving_years', NULL),
           if(s.points_recent_giving <> r.points_recent_giving, 'recent_giving', NULL)
       ) AS changed_rules
FROM ${summed_points} AS s JOIN rebuilt AS r USING (account_id)
WHERE changed_rules <> ''
