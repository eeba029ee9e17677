-- uses: genres_of_movies, normalised_tags
SELECT movie_id, count(DISTINCT normal_form) AS matched_tags, count(DISTINCT user_id) AS taggers,
       (SELECT count(rating) FROM ratings WHERE movie_id = tagged.movie_id) AS rating_count,
       (SELECT avg(rating) FROM ratings WHERE movie_id = tagged.movie_id) AS avg_rating
FROM normalised_tags AS tagged
WHERE normal_form IN ('gripping', 'warm', 'great cast')
  AND movie_id IN (SELECT id FROM movies)
  AND movie_id IN (SELECT movie_id FROM genres_of_movies WHERE genre IN ('Caper', 'Dreamplay'))
GROUP BY movie_id
