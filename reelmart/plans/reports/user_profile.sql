-- uses: genres_of_movies
WITH favourites AS (
    SELECT user_id, genre
    FROM ratings
    JOIN genres_of_movies USING (movie_id)
    WHERE rating >= 4
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT account.id AS user_id, count(ratings.user_id) AS rating_count,
       (SELECT count(*) FROM tags WHERE tags.user_id = account.id) AS tag_count,
       count(DISTINCT movie_id) AS movie_count, count(DISTINCT rated_at::DATE) AS active_days,
       avg(rating) AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       (SELECT genre FROM favourites WHERE favourites.user_id = account.id) AS favourite_genre
FROM (SELECT DISTINCT id FROM users WHERE id IS NOT NULL) AS account
LEFT JOIN ratings ON ratings.user_id = account.id
GROUP BY account.id
