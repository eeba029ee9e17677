WITH codes AS (
    SELECT id AS user_id,
           min(trim(zip_code, ' '))
               FILTER (regexp_full_match(trim(zip_code, ' '), '\d{5}(-\d{4})?')) AS code
    FROM users
    WHERE id IS NOT NULL
    GROUP BY id
), placed AS (
    SELECT user_id, coalesce(code[:1], 'other') AS "zone", coalesce(code[:3], 'other') AS area
    FROM codes
)
SELECT (grouping("zone") + grouping(area))::BIGINT AS "level", "zone", area,
       count(DISTINCT user_id) AS user_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating
FROM placed
LEFT JOIN ratings USING (user_id)
GROUP BY ROLLUP ("zone", area)
