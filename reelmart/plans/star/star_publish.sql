-- uses: legacy_combinations
SELECT id AS fact_rating_id, rating, user_id AS dim_user_id, movie_id AS dim_movie_id,
       rated_at, genre, tag
FROM legacy_combinations
