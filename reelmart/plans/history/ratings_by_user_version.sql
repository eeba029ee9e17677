-- uses: scd2_users
SELECT history.user_id IS NOT NULL AS "matched", history.age_group, occupation,
       count(*) AS rating_count, count(DISTINCT ratings.user_id) AS user_count,
       avg(rating) AS avg_rating
FROM ratings
LEFT JOIN scd2_users AS history
       ON history.user_id = ratings.user_id
      AND valid_from <= rated_at::DATE
      AND rated_at::DATE < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
