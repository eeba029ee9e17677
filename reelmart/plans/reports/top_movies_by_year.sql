WITH yearly AS (
    SELECT year(rated_at) AS "year", movie_id, count(DISTINCT user_id) AS raters,
           avg(rating) AS avg_rating
    FROM ratings
    WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
      AND movie_id IN (SELECT id FROM movies)
    GROUP BY ALL
)
SELECT "year", row_number() OVER (PARTITION BY "year" ORDER BY raters DESC, movie_id) AS "position",
       movie_id, (SELECT max(title) FROM movies WHERE id = movie_id) AS title, raters, avg_rating
FROM yearly
QUALIFY "position" <= 20
