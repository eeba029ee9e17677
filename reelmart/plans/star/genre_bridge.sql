-- uses: genres_of_movies, dim_genres
SELECT movie_id AS dim_movie_id, dim_genres_id, genre
FROM genres_of_movies
JOIN dim_genres USING (genre)
