SELECT date_trunc('hour', rated_at) AS hour_start, count(*) AS rating_count,
       avg(rating) AS avg_rating
FROM ratings
WHERE rated_at IS NOT NULL
GROUP BY ALL
