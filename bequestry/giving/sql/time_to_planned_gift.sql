WITH planned AS (
    SELECT account_id, year(min(created_at)) AS planned_year
    FROM opportunities
    WHERE lower(rtrim(gift_type, ' ')) = 'planned gift'
    GROUP BY account_id
),
hazards AS (
    SELECT (observed - year(first_close_date))::INT AS tenure_years, count(*) AS at_risk_count,
           count(*) FILTER (observed = planned_year) AS planned_count,
           planned_count / at_risk_count AS hazard
    FROM ${extract_households}
    LEFT JOIN planned USING (account_id)
    JOIN range(2016, 2025) AS years(observed) ON observed >= year(first_close_date)
    WHERE first_close_date > DATE '1900-01-01' AND (observed > planned_year) IS NOT TRUE
    GROUP BY tenure_years
)
SELECT *, 1 - product(1 - hazard) OVER (ORDER BY tenure_years) AS planned_share FROM hazards
