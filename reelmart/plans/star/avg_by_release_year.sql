-- uses: dim_movies
SELECT release_year, fsum(avg_rating) / count(avg_rating) AS avg_rating
FROM dim_movies
GROUP BY ALL
ORDER BY 1 NULLS LAST
