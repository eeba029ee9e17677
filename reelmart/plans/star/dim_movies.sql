-- uses: movie_means
SELECT DISTINCT id AS dim_movie_id, title, release_year, avg_rating
FROM movies
LEFT JOIN movie_means ON movie_id = id
