-- uses: user_versions
SELECT user_id, valid_from,
       CASE WHEN bool_and(complete) THEN 'inserted'
            WHEN NOT bool_or(complete) THEN 'deleted'
            WHEN count(DISTINCT (age_group, occupation, valid_to)) = 1 THEN 'unchanged'
            ELSE 'updated' END AS "action",
       last(age_group ORDER BY complete) AS age_group,
       last(occupation ORDER BY complete) AS occupation,
       last(valid_to ORDER BY complete) AS valid_to
FROM user_versions
GROUP BY user_id, valid_from
