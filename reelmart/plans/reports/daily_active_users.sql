WITH actions AS (
    SELECT *
    FROM (SELECT user_id, rated_at::DATE AS done_on, true AS is_rating FROM ratings
          UNION ALL
          SELECT user_id, created_at::DATE, false FROM tags)
    WHERE user_id IS NOT NULL AND done_on IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(done_on), max(done_on), INTERVAL 1 DAY))::DATE AS "day"
    FROM actions
)
SELECT "day",
       count(*) FILTER (done_on = "day" AND is_rating) AS rating_count,
       count(*) FILTER (done_on = "day" AND NOT is_rating) AS tag_count,
       count(DISTINCT user_id) FILTER (done_on = "day") AS users_1d,
       count(DISTINCT user_id) FILTER (done_on > "day" - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM calendar
LEFT JOIN actions ON done_on BETWEEN "day" - 27 AND "day"
GROUP BY "day"
