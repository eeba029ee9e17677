SELECT DISTINCT dense_rank() OVER (ORDER BY name NULLS LAST) AS dim_genres_id, name AS genre
FROM genres
