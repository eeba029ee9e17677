-- uses: calendar_keyed_ratings, dim_users, scd0_tags_append, scd0_movies_append, scd2_users
WITH runs AS (
    SELECT * EXCLUDE (dim_time_id, dim_date_id),
           if(rated_at < TIMESTAMP '2024-01-01', 1, 2) AS run_no,
           min(run_no) OVER (PARTITION BY time_of_day) AS time_run,
           min(run_no) OVER (PARTITION BY rated_on) AS date_run
    FROM calendar_keyed_ratings
), keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY time_run, time_of_day NULLS LAST) AS dim_time_id,
              dense_rank() OVER (ORDER BY date_run, rated_on NULLS LAST) AS dim_date_id
    FROM runs
), facts AS (
    SELECT DISTINCT ON (id) *
    FROM keyed
    WHERE id IS NOT NULL AND rated_at IS NOT NULL AND user_id IN (SELECT dim_user_id FROM dim_users)
    ORDER BY run_no, rated_at DESC, rating DESC NULLS LAST, user_id DESC, movie_id DESC NULLS LAST
), posts AS (
    SELECT DISTINCT user_id, movie_id, dim_tags_id FROM tags JOIN scd0_tags_append ON tag = tags.tags
)
SELECT id AS fact_rating_id, rating, facts.user_id AS dim_user_id, movie_id AS dim_movie_id,
       dim_time_id, dim_date_id, dim_tags_id, title, age_group, occupation
FROM facts
LEFT JOIN posts USING (user_id, movie_id)
LEFT JOIN scd0_movies_append ON scd0_movies_append.dim_movie_id = movie_id
LEFT JOIN scd2_users AS state ON state.user_id = facts.user_id
    AND valid_from <= rated_on AND rated_on < coalesce(valid_to, DATE 'infinity')
