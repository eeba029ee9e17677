-- uses: feed_fields
WITH all_rows AS (
    SELECT 'age_group' AS feed, * FROM age_group
    UNION ALL BY NAME SELECT 'occupations' AS feed, * FROM occupations
    UNION ALL BY NAME SELECT 'users' AS feed, * FROM users
    UNION ALL BY NAME SELECT 'movies' AS feed, * FROM movies
    UNION ALL BY NAME SELECT 'genres' AS feed, * FROM genres
    UNION ALL BY NAME SELECT 'genres_movies' AS feed, * FROM genres_movies
    UNION ALL BY NAME SELECT 'tags' AS feed, * FROM tags
    UNION ALL BY NAME SELECT 'ratings' AS feed, * FROM ratings
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM all_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
), measured AS (
    SELECT feed, column_name, cells.feed AS found, cell,
           CASE type WHEN 'integer' THEN try_cast(cell AS BIGINT)
                     WHEN 'timestamp' THEN epoch_us(try_cast(cell AS TIMESTAMP))
                     ELSE length(cell) END AS measure
    FROM feed_fields
    LEFT JOIN cells USING (feed, column_name)
)
SELECT feed AS table_name, column_name, count(found) AS row_count,
       count(found) - count(cell) AS "nulls", count(DISTINCT cell) AS distinct_values,
       min(measure) AS low, max(measure) AS high
FROM measured
GROUP BY ALL
