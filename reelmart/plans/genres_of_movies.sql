-- Each movie with each distinct genre name that is linked to it.
SELECT DISTINCT link.movie_id, genre.name AS genre
FROM genres_movies AS link
JOIN genres AS genre ON genre.id = link.genre_id
WHERE link.movie_id IS NOT NULL
