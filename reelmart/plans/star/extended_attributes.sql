-- uses: selected_ratings
SELECT selected_ratings.id AS fact_rating_id, age, minute(rated_at) AS "minute",
       dayname(rated_at) AS "weekday"
FROM selected_ratings
JOIN (
    SELECT id AS user_id, max(age) AS age
    FROM users
    WHERE occupation_id IN (SELECT id FROM occupations)
    GROUP BY id
) USING (user_id)
