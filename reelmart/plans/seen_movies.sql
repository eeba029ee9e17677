-- Each distinct pair of user and movie, and whether the user ever liked the movie.
SELECT user_id, movie_id, coalesce(max(rating) >= 4, false) AS liked
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY ALL
