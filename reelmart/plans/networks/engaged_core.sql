-- uses: seen_movies
WITH RECURSIVE peeling(user_id, movie_id, stays, settled) AS (
    SELECT user_id, movie_id, true, false FROM seen_movies
    UNION ALL
    SELECT *, bool_and(stays) OVER ()
    FROM (
        SELECT user_id, movie_id,
               least(count(*) OVER (PARTITION BY user_id),
                     count(*) OVER (PARTITION BY movie_id)) >= 10 AS stays
        FROM peeling
        WHERE peeling.stays AND NOT settled
    )
)
SELECT 'user' AS kind, user_id AS member_id, count(*) AS connections
FROM peeling WHERE settled GROUP BY ALL
UNION ALL
SELECT 'movie', movie_id, count(*)
FROM peeling WHERE settled GROUP BY ALL
