SELECT rated_at::DATE - days_before::INTEGER AS first_day, movie_id, count(*) AS rating_count,
       avg(rating) AS avg_rating
FROM (SELECT *, unnest(range(7)) AS days_before FROM ratings)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
