SELECT account_id,
       len([n FOR n IN [gifts_year_0, gifts_year_1, gifts_year_2,
                        gifts_year_3, gifts_year_4, gifts_year_5]
            IF n >= 1 AND NOT isnan(n)])::INT AS recent_years,
       length(years_donated) / 5 + 0.2 AS estimated_years,
       CASE rolling_status WHEN 'Active' THEN 5 WHEN 'Lapsed' THEN 3 ELSE 0 END
           AS points_donor_status,
       CASE WHEN partner_status = 'Active' THEN 5 WHEN partner_status IS NULL THEN 0 ELSE 1 END
           AS points_partner_status,
       CASE WHEN isnan(consecutive_years) THEN 0
            WHEN consecutive_years BETWEEN 8 AND 10 THEN 15
            WHEN consecutive_years BETWEEN 11 AND 14 THEN 20
            WHEN consecutive_years >= 15 THEN 25
            ELSE 0 END AS points_giving_streak,
       if(recent_years >= 3, 5, 0) AS points_recent_giving,
       if(first_close_date <= DATE '2004-12-31', 5, 0) AS points_early_donor,
       if(family_foundation IS NULL, 0, -15) AS points_family_foundation,
       CASE WHEN estimated_years >= 10 THEN 13 WHEN estimated_years >= 8 THEN 10 ELSE 0 END
           AS points_giving_years,
       points_donor_status + points_partner_status + points_giving_streak + points_recent_giving
           + points_early_donor + points_family_foundation + points_giving_years AS history_points
FROM accounts
