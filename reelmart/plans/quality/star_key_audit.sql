-- uses: dim_users, dim_movies, dim_tags, dim_time, dim_date, dim_genres, fact_ratings
WITH stored AS (
    SELECT 'dim_users' AS table_name, dim_user_id AS id FROM dim_users
    UNION ALL SELECT 'dim_movies', dim_movie_id FROM dim_movies
    UNION ALL SELECT 'dim_tags', dim_tags_id FROM dim_tags
    UNION ALL SELECT 'dim_time', dim_time_id FROM dim_time
    UNION ALL SELECT 'dim_date', dim_date_id FROM dim_date
    UNION ALL SELECT 'dim_genres', dim_genres_id FROM dim_genres
    UNION ALL SELECT 'fact_ratings', fact_rating_id FROM fact_ratings
), star_keys(table_name, column_name) AS (
    VALUES ('dim_users', 'dim_user_id'), ('dim_movies', 'dim_movie_id'),
           ('dim_tags', 'dim_tags_id'), ('dim_time', 'dim_time_id'), ('dim_date', 'dim_date_id'),
           ('dim_genres', 'dim_genres_id'), ('fact_ratings', 'fact_rating_id')
), dangling AS (
    SELECT *
    FROM fact_ratings UNPIVOT (id FOR column_name IN (COLUMNS('dim_')))
    JOIN star_keys USING (column_name)
    ANTI JOIN stored USING (table_name, id)
)
SELECT table_name, column_name, 'null_key' AS kind,
       count(stored.table_name) - count(id) AS violations
FROM star_keys LEFT JOIN stored USING (table_name) GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'duplicate_key', count(id) - count(DISTINCT id)
FROM star_keys LEFT JOIN stored USING (table_name) GROUP BY ALL
UNION ALL
SELECT 'fact_ratings', column_name, 'orphan', count(id)
FROM star_keys LEFT JOIN dangling USING (column_name) WHERE column_name LIKE 'dim%' GROUP BY ALL
