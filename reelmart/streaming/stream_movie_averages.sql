-- uses: movie_means
SELECT DISTINCT id AS dim_movie_id, coalesce(rating_count, 0) AS rating_count, avg_rating,
       last_rated_at
FROM movies
LEFT JOIN movie_means ON movie_id = id
WHERE id IS NOT NULL
