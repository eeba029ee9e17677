-- uses: seen_movies
WITH audiences AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size FROM seen_movies
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a
    JOIN audiences AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id)
           AS "position",
       neighbour_id, shared_users, similarity
FROM pairs
QUALIFY "position" <= 10
