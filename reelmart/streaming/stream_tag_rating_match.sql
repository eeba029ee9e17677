SELECT tags.id AS tag_id, ratings.id AS rating_id, user_id, movie_id, tags.tags AS tag, rating,
       created_at, rated_at
FROM tags
JOIN ratings USING (user_id, movie_id)
WHERE rated_at BETWEEN created_at - INTERVAL 1 HOUR AND created_at + INTERVAL 1 HOUR
