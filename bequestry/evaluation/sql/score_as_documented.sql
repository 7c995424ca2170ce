SELECT account_id, score, score_all_rules - score AS unsummed_gap,
       if(len([n FOR n IN [gifts_year_0, gifts_year_1, gifts_year_2, gifts_year_3, gifts_year_4]
               IF n >= 1 AND NOT isnan(n)]) >= 3, 5, 0) - points_recent_giving AS recent_gap,
       coalesce(points_by_list, 0) - points_giving_years AS years_gap,
       score + unsummed_gap + recent_gap + years_gap AS documented_score
FROM ${score_components}
JOIN accounts USING (account_id)
LEFT JOIN ${years_donated_audit} USING (account_id)
