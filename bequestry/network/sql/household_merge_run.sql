WITH members AS MATERIALIZED (
    SELECT accounts.*, coalesce(cluster_id, account_id) AS owner,
           coalesce(cluster_size, 1) AS merged_count
    FROM accounts LEFT JOIN ${duplicate_household_clusters} USING (account_id)
),
addresses AS (
    SELECT DISTINCT ON (owner) *
    FROM members
    ORDER BY owner, (trim(billing_street, ' ') <> '') IS TRUE DESC,
             last_close_date DESC NULLS LAST, account_id
),
giving AS (
    SELECT owner, min(close_date) AS first_day, max(close_date) AS last_day,
           list_reverse_sort(list(DISTINCT gift_year)) AS years
    FROM ${received_gifts} JOIN members USING (account_id)
    GROUP BY owner
),
people AS (
    SELECT owner, count(DISTINCT contact_id) AS n
    FROM contacts JOIN members USING (account_id) GROUP BY owner
),
gifts AS (
    SELECT owner, count(DISTINCT opportunity_id) AS n
    FROM opportunities JOIN members USING (account_id) GROUP BY owner
)
SELECT owner AS account_id, kept.merged_count, home.account_id AS address_from,
       home.billing_street, home.billing_city, home.billing_state_code,
       home.billing_postal_code, home.billing_country_code,
       CASE WHEN alone THEN kept.rolling_status WHEN years IS NULL THEN 'Non-Donor'
            WHEN years[1] = 2024 THEN 'Active' ELSE 'Lapsed' END AS rolling_status,
       if(alone, kept.first_close_date, first_day) AS first_close_date,
       if(alone, kept.last_close_date, last_day) AS last_close_date,
       if(alone, kept.years_donated, array_to_string(list_sort(years), ';')) AS years_donated,
       CASE WHEN alone THEN kept.consecutive_years
            WHEN years[1] >= 2023 THEN len([y FOR y, n IN years IF y + n - 1 = years[1]])
            ELSE 0 END AS consecutive_years,
       coalesce(people.n, 0) AS contact_count, coalesce(gifts.n, 0) AS opportunity_count
FROM (SELECT *, merged_count = 1 AS alone FROM members WHERE account_id = owner) AS kept
JOIN addresses AS home USING (owner)
LEFT JOIN giving USING (owner)
LEFT JOIN people USING (owner)
LEFT JOIN gifts USING (owner)
