-- uses: banded_users
SELECT account.age_group AS coded_band, lookup.id AS lookup_id, lookup.name AS lookup_band,
       count(*) AS user_rows, min(age) AS min_age, max(age) AS max_age
FROM banded_users AS account
ASOF LEFT JOIN age_group AS lookup ON account.age >= lookup.id
GROUP BY ALL
