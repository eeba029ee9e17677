-- uses: genres_of_movies
WITH genre_lists AS (
    SELECT movie_id, count(*) AS n, string_agg(genre, '|' ORDER BY genre) AS joined
    FROM genres_of_movies
    GROUP BY ALL
), tag_lists AS (
    SELECT movie_id, count(tags) AS n, string_agg(tags, '|' ORDER BY tags) AS joined
    FROM (SELECT DISTINCT movie_id, tags FROM tags)
    GROUP BY ALL
)
SELECT id AS dim_movie_id, title, release_year,
       coalesce(genre_lists.n, 0) AS genre_count, coalesce(tag_lists.n, 0) AS tag_count,
       coalesce(genre_lists.joined, '') AS genres, coalesce(tag_lists.joined, '') AS tags
FROM (SELECT DISTINCT * FROM movies)
LEFT JOIN genre_lists ON genre_lists.movie_id = id
LEFT JOIN tag_lists ON tag_lists.movie_id = id
