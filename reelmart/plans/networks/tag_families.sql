WITH RECURSIVE posts AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS posts_with_tag
    FROM (SELECT DISTINCT user_id, movie_id, tags AS tag FROM tags)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL
), linked AS (
    SELECT a.tag, b.tag AS other
    FROM posts AS a
    JOIN posts AS b ON a.user_id = b.user_id AND a.movie_id = b.movie_id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag, a.posts_with_tag, b.posts_with_tag
    HAVING count(*) >= 2 AND 10 * count(*) >= a.posts_with_tag + b.posts_with_tag - count(*)
), reachable(tag, relative) AS (
    SELECT tag, tag FROM linked
    UNION
    SELECT reachable.tag, other FROM reachable JOIN linked ON linked.tag = relative
)
SELECT tag, min(relative) AS "family", count(*) AS family_size,
       (SELECT count(*) FROM linked WHERE linked.tag = reachable.tag) AS links
FROM reachable
GROUP BY tag
