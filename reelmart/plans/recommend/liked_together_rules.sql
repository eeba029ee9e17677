-- uses: seen_movies
WITH likes AS (
    SELECT user_id, movie_id FROM seen_movies WHERE liked
), premise_fans AS (
    SELECT *, count(*) OVER (PARTITION BY if_movie_1, if_movie_2) AS fans
    FROM (
        SELECT user_id, movie_id AS if_movie_1, NULL::BIGINT AS if_movie_2 FROM likes
        UNION ALL
        SELECT a.user_id, a.movie_id, b.movie_id
        FROM likes AS a
        JOIN likes AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    )
    QUALIFY fans >= 15
), rules AS (
    SELECT if_movie_1, if_movie_2, movie_id AS then_movie, count(*) AS support,
           count(*) / fans AS confidence
    FROM premise_fans
    JOIN likes USING (user_id)
    WHERE movie_id <> if_movie_1 AND movie_id IS DISTINCT FROM if_movie_2
    GROUP BY if_movie_1, if_movie_2, movie_id, fans
    HAVING count(*) >= 15 AND 10 * count(*) >= 3 * fans
)
SELECT *, confidence * (SELECT count(DISTINCT user_id) FROM likes)
              / (SELECT count(*) FROM likes WHERE movie_id = then_movie) AS lift
FROM rules
