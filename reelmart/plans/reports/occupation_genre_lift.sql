-- uses: dim_users, genres_of_movies
SELECT occupation, genre, count(*) AS rating_count, avg(rating) AS avg_rating,
       count(*) * sum(count(*)) OVER ()
           / sum(count(*)) OVER (PARTITION BY occupation)
           / sum(count(*)) OVER (PARTITION BY genre) AS lift
FROM ratings
JOIN (SELECT DISTINCT dim_user_id AS user_id, occupation FROM dim_users) USING (user_id)
JOIN genres_of_movies USING (movie_id)
WHERE rating IS NOT NULL
GROUP BY occupation, genre
