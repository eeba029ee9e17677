WITH samples AS (
    SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance
    FROM ratings
    JOIN (SELECT DISTINCT id AS user_id, gender FROM users) USING (user_id)
    WHERE rating IS NOT NULL
    GROUP BY ALL
    HAVING n >= 10
)
SELECT movie_id, f.n AS count_f, m.n AS count_m, f.mean AS avg_f, m.mean AS avg_m,
       (f.mean - m.mean) / nullif(sqrt(f.variance / f.n + m.variance / m.n), 0) AS t_value
FROM samples AS f
JOIN samples AS m USING (movie_id)
WHERE f.gender = 'F' AND m.gender = 'M'
