WITH used AS (
    SELECT movie_id, rated_at::DATE AS "day", rating
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
), busy AS (
    SELECT movie_id, "day", count(*) AS rating_count, avg(rating) AS avg_rating
    FROM used
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT busy.movie_id, busy."day", rating_count, count(used.rating) AS prior_count, avg_rating,
       avg(used.rating) AS prior_avg
FROM busy
LEFT JOIN used ON used.movie_id = busy.movie_id
              AND used."day" BETWEEN busy."day" - 28 AND busy."day" - 1
GROUP BY ALL
HAVING 28 * rating_count >= 5 * prior_count
