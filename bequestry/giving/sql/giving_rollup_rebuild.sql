SELECT account_id, min(close_date) AS first_close_date, max(close_date) AS last_close_date,
       count(gift_year) AS closed_gift_count,
       count(*) FILTER (gift_year = 2024) AS gifts_year_0,
       count(*) FILTER (gift_year = 2023) AS gifts_year_1,
       count(*) FILTER (gift_year = 2022) AS gifts_year_2,
       count(*) FILTER (gift_year = 2021) AS gifts_year_3,
       count(*) FILTER (gift_year = 2020) AS gifts_year_4,
       count(*) FILTER (gift_year = 2019) AS gifts_year_5,
       nullif(array_to_string(list_sort(list_distinct(list(gift_year))), ';'), '') AS years_donated,
       coalesce(any_value(streak_years), 0) AS consecutive_years,
       CASE WHEN max(gift_year) = 2024 THEN 'Active'
            WHEN count(gift_year) > 0 THEN 'Lapsed'
            ELSE 'Non-Donor' END AS rolling_status
FROM (SELECT account_id FROM accounts)
LEFT JOIN ${received_gifts} USING (account_id)
LEFT JOIN (SELECT * FROM ${giving_streaks} WHERE is_current) USING (account_id)
GROUP BY account_id
