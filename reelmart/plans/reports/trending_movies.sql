WITH weekly AS (
    SELECT movie_id, date_trunc('week', rated_at)::DATE AS week_start, count(*) AS n
    FROM ratings
    WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT this.week_start, this.movie_id, this.n AS rating_count,
           coalesce(previous.n, 0) AS previous_count, rating_count - previous_count AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS previous
           ON previous.movie_id = this.movie_id AND previous.week_start = this.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id) AS "position",
       movie_id, rating_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY "position" <= 5
