-- uses: dim_users, fact_ratings, rating_grain_fact, tag_bridge, scd2_users
WITH stored AS (
    SELECT 'dim_users' AS table_name, dim_user_id AS person, dim_user_id AS id FROM dim_users
    UNION ALL SELECT 'fact_ratings', dim_user_id, fact_rating_id FROM fact_ratings
    UNION ALL SELECT 'rating_grain_fact', dim_user_id, fact_rating_id FROM rating_grain_fact
    UNION ALL SELECT 'tag_bridge', dim_user_id, fact_rating_id
              FROM tag_bridge JOIN rating_grain_fact USING (fact_rating_id)
    UNION ALL SELECT 'scd2_users', user_id, user_id FROM scd2_users
), judged AS (
    SELECT *, EXISTS (FROM erasure_requests WHERE user_id = person) AS erased FROM stored
)
SELECT table_name, count(*) FILTER (erased) AS rows_removed,
       count(DISTINCT person) FILTER (erased) AS users_removed,
       count(*) FILTER (NOT erased) AS rows_left,
       (sum(id) FILTER (NOT erased))::DECIMAL(38, 0) AS id_total
FROM unnest(['dim_users', 'fact_ratings', 'rating_grain_fact', 'tag_bridge', 'scd2_users'])
    AS names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
