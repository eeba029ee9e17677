-- uses: current_ratings_upsert
SELECT first_rating, rating AS latest_rating, count(*) AS revisions,
       avg((epoch_us(rated_at) - epoch_us(first_rated_at)) / 86400e6) AS avg_days_apart
FROM current_ratings_upsert
WHERE rated_at > first_rated_at
GROUP BY ALL
