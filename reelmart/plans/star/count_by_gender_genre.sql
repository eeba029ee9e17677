-- uses: legacy_combinations
SELECT gender, genre, count(*) AS rating_count
FROM legacy_combinations, dim_users
WHERE dim_user_id = user_id
GROUP BY ALL
ORDER BY 1 NULLS LAST, 3 DESC, 2 NULLS LAST
