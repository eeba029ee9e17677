WITH marked AS (
    SELECT *,
           coalesce(rated_at > lag(rated_at) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY rated_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS session_no
    FROM marked
)
SELECT user_id, session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at,
       count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM numbered
GROUP BY ALL
