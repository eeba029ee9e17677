WITH RECURSIVE steps AS (
    SELECT movie_id AS source,
           lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), movie_id) AS target
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY user_id, movie_id
), nodes AS (
    SELECT source AS movie_id, count(target) AS out_weight, count(*) OVER () AS n
    FROM steps
    GROUP BY source
), scores(iteration, movie_id, out_weight, score) AS (
    SELECT 0, movie_id, out_weight, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, nodes.movie_id, nodes.out_weight,
           0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + coalesce(stranded, 0) / n)
    FROM nodes
    JOIN (SELECT iteration, sum(score) FILTER (out_weight = 0) AS stranded
          FROM scores GROUP BY iteration) ON iteration < 15
    LEFT JOIN (SELECT target, sum(score / out_weight) AS received
               FROM scores JOIN steps ON source = movie_id AND target IS NOT NULL
               GROUP BY target) ON target = nodes.movie_id
)
SELECT movie_id, (SELECT count(*) FROM steps WHERE target = movie_id) AS in_weight, score
FROM scores
WHERE iteration = 15
