-- uses: loaded_feeds, selected_ratings, genres_of_movies
SELECT id AS fact_rating_id, rating, user_id AS dim_user_id, movie_id AS dim_movie_id, rated_at,
       EXISTS (FROM movies WHERE movies.id = fact.movie_id) AS in_catalogue,
       (SELECT count(*) FROM genres_of_movies WHERE movie_id = fact.movie_id) AS genre_count,
       (SELECT count(DISTINCT tags.tags) FROM tags
        WHERE user_id = fact.user_id AND movie_id = fact.movie_id) AS tag_count
FROM selected_ratings AS fact
