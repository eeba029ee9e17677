-- uses: selected_ratings
WITH accounts AS (
    SELECT DISTINCT ON (account.id) account.id AS user_id, age, age_group, gender, job.name
    FROM banded_users AS account
    JOIN occupations AS job ON job.id = occupation_id
    ORDER BY age DESC NULLS LAST, gender DESC NULLS LAST, job.name DESC NULLS LAST
), entries AS (
    SELECT DISTINCT ON (id) id AS movie_id, title, release_year
    FROM movies
    ORDER BY title DESC NULLS LAST, release_year DESC NULLS LAST
)
SELECT id AS fact_rating_id, rating, user_id, movie_id, age, age_group, gender, name AS occupation,
       title, release_year, rated_on AS rating_date, year(rated_at) AS "year",
       hour(rated_at) AS "hour", minute(rated_at) AS "minute", dayname(rated_at) AS "weekday"
FROM selected_ratings
JOIN accounts USING (user_id)
LEFT JOIN entries USING (movie_id)
