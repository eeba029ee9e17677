-- uses: legacy_combinations
SELECT id AS fact_rating_id, rating, user_id AS dim_user_id, movie_id AS dim_movie_id,
       dim_time_id, dim_date_id, dim_genres_id, dim_tags_id
FROM legacy_combinations
