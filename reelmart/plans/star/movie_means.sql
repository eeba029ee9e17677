-- Each movie's mean rating, rounded half away from zero to six decimals in integer arithmetic.
SELECT movie_id, count(*) AS rating_count, max(rated_at) AS last_rated_at,
       sign(sum(rating)) * ((abs(sum(rating)) * 2000000 + count(*)) // (2 * count(*))) / 1e6
           AS avg_rating
FROM ratings
WHERE rating IS NOT NULL
GROUP BY movie_id
