-- uses: selected_ratings
WITH loads AS (
    SELECT *, if(row_number() OVER (ORDER BY id) <= count(*) OVER () * 4 // 5, 1, 2) AS load_no
    FROM selected_ratings
), first_seen AS (
    SELECT *, min(load_no) OVER (PARTITION BY time_of_day) AS time_load,
              min(load_no) OVER (PARTITION BY rated_on) AS date_load
    FROM loads
)
SELECT id AS fact_rating_id, rating, user_id AS dim_user_id, movie_id AS dim_movie_id,
       dense_rank() OVER (ORDER BY time_load, time_of_day) AS dim_time_id,
       dense_rank() OVER (ORDER BY date_load, rated_on) AS dim_date_id,
       load_no::BIGINT AS load_no
FROM first_seen
