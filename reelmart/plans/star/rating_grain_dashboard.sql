-- uses: selected_ratings, genres_of_movies
WITH described AS (
    SELECT *
    FROM selected_ratings
    JOIN dim_users ON dim_user_id = user_id
    JOIN genres_of_movies USING (movie_id)
), reached AS (
    SELECT 'gender_genre' AS chart, gender AS label_1, genre AS label_2, id, rating FROM described
    UNION SELECT 'genre_age', genre, age_group, id, rating FROM described
    UNION SELECT 'hour', hour(rated_at)::VARCHAR, NULL, id, rating FROM selected_ratings
    UNION SELECT 'month', monthname(rated_at), NULL, id, rating FROM selected_ratings
)
SELECT chart, label_1, label_2, count(*) AS rating_count, avg(rating) AS avg_rating
FROM reached
GROUP BY ALL
