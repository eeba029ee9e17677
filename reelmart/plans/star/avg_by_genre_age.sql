-- uses: legacy_combinations
SELECT genre, age_group, sign(stars) * ((abs(stars) * 2000000 + n) // (2 * n)) / 1e6 AS avg_rating
FROM (
    SELECT genre, age_group, sum(rating) AS stars, nullif(count(rating), 0) AS n
    FROM legacy_combinations, dim_users
    WHERE dim_user_id = user_id
    GROUP BY ALL
)
ORDER BY 1 NULLS LAST, 2
