-- uses: banded_users
WITH banded AS (
    SELECT age_group, hour(rated_at) AS "hour", isodow(rated_at) AS day_no
    FROM ratings
    JOIN (SELECT DISTINCT id AS user_id, age_group FROM banded_users) USING (user_id)
    WHERE rated_at IS NOT NULL
), grid AS (
    SELECT age_group, unnest(range(24)) AS "hour" FROM (SELECT DISTINCT age_group FROM banded)
)
SELECT age_group, "hour",
       count(*) FILTER (day_no = 1) AS monday,
       count(*) FILTER (day_no = 2) AS tuesday,
       count(*) FILTER (day_no = 3) AS wednesday,
       count(*) FILTER (day_no = 4) AS thursday,
       count(*) FILTER (day_no = 5) AS friday,
       count(*) FILTER (day_no = 6) AS saturday,
       count(*) FILTER (day_no = 7) AS sunday
FROM grid
LEFT JOIN banded USING (age_group, "hour")
GROUP BY ALL
