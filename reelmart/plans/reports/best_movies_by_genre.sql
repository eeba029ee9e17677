-- uses: genres_of_movies
WITH used AS (
    SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
), scored AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
           (sum(rating) + 10 * (SELECT avg(rating) FROM used)) / (count(*) + 10) AS score
    FROM used
    GROUP BY movie_id
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS "position",
       movie_id, rating_count, avg_rating, score
FROM scored
JOIN genres_of_movies USING (movie_id)
QUALIFY "position" <= 10
