-- uses: loaded_feeds, dim_users, dim_movies, dim_tags, dim_time, dim_date, dim_genres, fact_ratings
WITH cells AS (
    SELECT 'dim_users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_movies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_movies)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_tags', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_tags)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_time', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_time)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_date', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_genres', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_genres)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_ratings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_ratings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), star_columns AS (
    SELECT table_name, unnest(integers || others) AS column_name, integers
    FROM (VALUES
        ('dim_users', ['dim_user_id'], ['gender', 'zip_code', 'age_group', 'occupation']),
        ('dim_movies', ['dim_movie_id'], ['title', 'release_year', 'avg_rating']),
        ('dim_tags', ['dim_tags_id'], ['tag']),
        ('dim_time', ['dim_time_id', 'timestamp', 'hour'], ['am_pm']),
        ('dim_date', ['dim_date_id', 'year', 'month', 'day', 'day_of_week'],
                     ['timestamp', 'day_string', 'month_string']),
        ('dim_genres', ['dim_genres_id'], ['genre']),
        ('fact_ratings', ['fact_rating_id', 'rating', 'dim_user_id', 'dim_movie_id', 'dim_time_id',
                          'dim_date_id', 'dim_genres_id', 'dim_tags_id'], [])
    ) AS star(table_name, integers, others)
)
SELECT table_name, column_name,
       count(cells.table_name) AS row_count,
       count(cell) AS filled,
       count(DISTINCT cell) AS distinct_values,
       (sum(try_cast(cell AS BIGINT)) FILTER (list_contains(integers, column_name)))::DECIMAL(38, 0)
           AS total
FROM star_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
