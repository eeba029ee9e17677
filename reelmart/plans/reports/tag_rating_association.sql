WITH standing AS (
    SELECT tags AS tag,
           (SELECT last(rating ORDER BY rated_at, rating)
            FROM ratings
            WHERE user_id = tags.user_id AND movie_id = tags.movie_id
              AND rated_at <= created_at AND rating IS NOT NULL) AS rating
    FROM tags
    WHERE tags IS NOT NULL
)
SELECT tag, count(*) AS uses, count(rating) AS "matched",
       count(*) FILTER (rating >= 4) AS positive, count(*) FILTER (rating <= 2) AS negative,
       avg(rating) AS avg_rating
FROM standing
GROUP BY tag
