-- uses: movie_similarity
WITH candidates AS (
    SELECT user_id, neighbour_id AS movie_id, count(*) AS votes, max(similarity) AS best_similarity
    FROM seen_movies
    JOIN movie_similarity USING (movie_id)
    WHERE liked
    GROUP BY user_id, neighbour_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, best_similarity DESC, movie_id)
           AS "position",
       movie_id, votes, best_similarity
FROM candidates
ANTI JOIN seen_movies USING (user_id, movie_id)
QUALIFY "position" <= 5
