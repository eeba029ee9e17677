WITH plain AS (
    SELECT id, release_year, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS text
    FROM movies
    WHERE id IS NOT NULL
), listings AS (
    SELECT DISTINCT id, release_year,
           CASE WHEN text LIKE '%, the' THEN 'the ' || left(text, -5)
                WHEN text LIKE '%, an' THEN 'an ' || left(text, -4)
                WHEN text LIKE '%, a' THEN 'a ' || left(text, -3)
                ELSE text END AS match_title
    FROM plain
    WHERE text <> ''
)
SELECT match_title, release_year, id AS movie_id, min(id) OVER film AS keep_id,
       (SELECT count(*) FROM ratings WHERE ratings.movie_id = listings.id) AS rating_count
FROM listings
WINDOW film AS (PARTITION BY match_title, release_year)
QUALIFY count(*) OVER film > 1
