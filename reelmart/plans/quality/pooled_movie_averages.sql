-- uses: duplicate_movies
WITH RECURSIVE same_film AS (
    SELECT movie_id, keep_id AS other FROM duplicate_movies
    UNION SELECT keep_id, movie_id FROM duplicate_movies
), reachable(movie_id, relative) AS (
    SELECT id, id FROM movies WHERE id IS NOT NULL
    UNION
    SELECT reachable.movie_id, other FROM reachable JOIN same_film ON same_film.movie_id = relative
), films AS (
    SELECT movie_id, min(relative) AS keep_id FROM reachable GROUP BY movie_id
)
SELECT keep_id, count(DISTINCT movie_id) AS pooled_ids, count(rating) AS rating_count,
       avg(rating) AS avg_rating
FROM films
LEFT JOIN ratings USING (movie_id)
GROUP BY keep_id
