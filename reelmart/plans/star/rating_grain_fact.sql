-- uses: selected_ratings
SELECT id AS fact_rating_id, rating, user_id AS dim_user_id, movie_id AS dim_movie_id,
       dim_time_id, dim_date_id
FROM selected_ratings
