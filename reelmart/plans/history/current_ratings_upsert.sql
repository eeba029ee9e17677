SELECT user_id, movie_id,
       last(rating ORDER BY rated_at, rating) AS rating, max(rated_at) AS rated_at,
       first(rating ORDER BY rated_at, rating) AS first_rating, min(rated_at) AS first_rated_at
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY user_id, movie_id
