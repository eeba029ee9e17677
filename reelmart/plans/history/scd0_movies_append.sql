SELECT DISTINCT ON (id) id AS dim_movie_id, title, release_year, delivered_on AS added_on
FROM (SELECT * FROM movie_deliveries UNION ALL BY NAME SELECT * FROM movies)
WHERE id IS NOT NULL
ORDER BY delivered_on NULLS FIRST, title DESC NULLS LAST, release_year DESC NULLS LAST
