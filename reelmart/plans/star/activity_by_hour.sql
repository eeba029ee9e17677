-- uses: legacy_combinations
SELECT hour(rated_at) AS "hour", count(*) AS rating_count
FROM legacy_combinations
GROUP BY ALL
ORDER BY 1
