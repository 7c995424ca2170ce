SELECT country_code, score, count(*) AS household_count,
       sum(count(*)) OVER (PARTITION BY country_code ORDER BY score DESC)::BIGINT
           AS count_at_or_above,
       count_at_or_above / sum(count(*)) OVER (PARTITION BY country_code) AS share_at_or_above
FROM (SELECT unnest([country_code, 'ALL']) AS country_code, score FROM ${household_regions})
GROUP BY country_code, score
