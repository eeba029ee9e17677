-- uses: legacy_combinations
SELECT month_string, sign(stars) * ((abs(stars) * 2000000 + n) // (2 * n)) / 1e6 AS avg_rating
FROM (
    SELECT month(rated_at) AS month_no, monthname(rated_at) AS month_string,
           sum(rating) AS stars, nullif(count(rating), 0) AS n
    FROM legacy_combinations
    GROUP BY ALL
)
ORDER BY month_no
