WITH RECURSIVE used AS (
    SELECT user_id, movie_id, rating, avg(rating) OVER () AS overall
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
), movie_offsets(iteration, movie_id, shift) AS (
    SELECT 1, movie_id, sum(rating - overall) / (count(*) + 5) FROM used GROUP BY movie_id
    UNION ALL
    SELECT iteration + 1, movie_id, sum(rating - overall - user_shift) / (count(*) + 5)
    FROM used
    JOIN (
        SELECT iteration, user_id, sum(rating - overall - shift) / (count(*) + 5) AS user_shift
        FROM used
        JOIN movie_offsets USING (movie_id)
        WHERE iteration < 10
        GROUP BY iteration, user_id
    ) USING (user_id)
    GROUP BY iteration, movie_id
)
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
       any_value(overall + shift) AS adjusted_score
FROM used
JOIN movie_offsets USING (movie_id)
WHERE iteration = 10
GROUP BY movie_id
