WITH points AS (
    SELECT account_id, [
        CASE lower(rtrim(rolling_status, ' ')) WHEN 'active' THEN 8 WHEN 'lapsed' THEN 2 END,
        CASE WHEN isnan(consecutive_years) THEN NULL
             WHEN consecutive_years >= 15 THEN 30
             WHEN consecutive_years >= 10 THEN 20
             WHEN consecutive_years >= 5 THEN 10 END,
        CASE WHEN family_foundation IS NOT NULL THEN -10 END,
        CASE WHEN first_close_date <= DATE '2009-12-31' THEN 6 END,
        CASE WHEN len([n FOR n IN [gifts_year_0, gifts_year_1, gifts_year_2]
                       IF n >= 1 AND NOT isnan(n)]) >= 2 THEN 4 END,
        CASE WHEN account_id IN (
            SELECT account_id FROM opportunities
            WHERE lower(rtrim(gift_type, ' ')) IN ('stock gift', 'donor advised fund')
              AND amount >= 1000) THEN 12 END,
        CASE WHEN account_id IN (
            SELECT account_id FROM affiliations JOIN contacts USING (contact_id)
            WHERE lower(rtrim(title, ' ')) IN ('board member', 'owner')) THEN 3 END
    ] AS earned
    FROM accounts
    WHERE lower(rtrim(account_type, ' ')) = 'household'
)
SELECT account_id, coalesce(list_sum(earned), 0)::INT AS draft_score,
       list_count(earned)::INT AS rules_met
FROM points
