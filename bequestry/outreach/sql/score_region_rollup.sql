SELECT CASE grouping(country_code, state_code, postal_area)
           WHEN 0 THEN 'postal_area' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
       END AS region_level,
       country_code, state_code, postal_area, count(*) AS household_count,
       count(*) FILTER (score >= 30) AS prospect_count,
       avg(score) AS mean_score, median(score) AS median_score
FROM ${household_regions}
GROUP BY ROLLUP (country_code, state_code, postal_area)
HAVING count(*) > 0
