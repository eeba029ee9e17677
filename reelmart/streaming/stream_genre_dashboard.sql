-- uses: dim_users, genres_of_movies
SELECT genre, gender, age_group, count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings
JOIN (SELECT DISTINCT dim_user_id AS user_id, gender, age_group FROM dim_users) USING (user_id)
JOIN genres_of_movies USING (movie_id)
GROUP BY ALL
