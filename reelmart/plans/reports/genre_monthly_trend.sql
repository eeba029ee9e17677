-- uses: genres_of_movies
WITH used AS (
    SELECT movie_id, rating, date_trunc('month', rated_at)::DATE AS month_start
    FROM ratings
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL
), monthly AS (
    SELECT genre, month_start, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM used
    JOIN genres_of_movies USING (movie_id)
    GROUP BY ALL
)
SELECT this.*,
       this.rating_count / (SELECT count(*) FROM used WHERE month_start = this.month_start)
           AS "share",
       coalesce(earlier.rating_count, 0) AS prior_year_count,
       (sum(this.rating_count) OVER (PARTITION BY this.genre ORDER BY this.month_start))::BIGINT
           AS running_count
FROM monthly AS this
LEFT JOIN monthly AS earlier
       ON earlier.genre = this.genre AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
