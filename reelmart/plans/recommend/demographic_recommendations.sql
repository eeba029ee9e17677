-- uses: banded_users, seen_movies
WITH members AS (
    SELECT DISTINCT ON (id) id AS user_id, dense_rank() OVER (ORDER BY gender, age_group) AS segment
    FROM banded_users
    WHERE id IS NOT NULL
    ORDER BY age DESC NULLS LAST, gender DESC NULLS LAST
), favourites AS (
    SELECT segment, movie_id, count(*) AS fans
    FROM seen_movies
    JOIN members USING (user_id)
    WHERE liked
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY fans DESC, movie_id) AS "position",
       movie_id, fans
FROM members
JOIN favourites USING (segment)
ANTI JOIN seen_movies USING (user_id, movie_id)
QUALIFY "position" <= 5
