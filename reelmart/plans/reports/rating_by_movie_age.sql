WITH released AS (
    SELECT id AS movie_id, min(release_year)::BIGINT AS released_in
    FROM movies
    WHERE regexp_full_match(release_year, '\d{4}')
    GROUP BY id
), per_movie AS (
    SELECT year(rated_at) - released_in AS movie_age, movie_id, count(*) AS n, sum(rating) AS stars
    FROM ratings
    JOIN released USING (movie_id)
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL
)
SELECT movie_age, sum(n)::BIGINT AS rating_count, count(*) AS movie_count,
       sum(stars) / sum(n) AS avg_rating, avg(stars / n) AS avg_of_movies
FROM per_movie
GROUP BY movie_age
