SELECT account_id, length(years_donated)::INT AS text_length,
       len(list_distinct([run FOR run IN regexp_extract_all(years_donated, '[0-9]+')
                          IF length(run) = 4 AND run BETWEEN '1900' AND '2099']))::INT
           AS listed_years,
       CASE WHEN text_length >= 49 THEN 13 WHEN text_length >= 39 THEN 10 ELSE 0 END
           AS points_by_length,
       CASE WHEN listed_years >= 10 THEN 13 WHEN listed_years >= 8 THEN 10 ELSE 0 END
           AS points_by_list,
       points_by_length - points_by_list AS points_gap
FROM accounts
WHERE years_donated IS NOT NULL
