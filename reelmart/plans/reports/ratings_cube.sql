-- uses: banded_users, genres_of_movies
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, user_id, movie_id, rating, year(rated_at) AS "year"
    FROM ratings
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
), reached AS (
    SELECT grouping(gender, age_group, genre, "year")::BIGINT AS "level",
           gender, age_group, genre, "year", user_id, rating
    FROM used
    JOIN banded_users ON banded_users.id = user_id
    LEFT JOIN genres_of_movies USING (movie_id)
    GROUP BY row_no, user_id, rating, CUBE (gender, age_group, genre, "year")
)
SELECT "level", gender, age_group, genre, "year", count(*) AS rating_count,
       count(DISTINCT user_id) AS user_count, avg(rating) AS avg_rating
FROM reached
GROUP BY ALL
