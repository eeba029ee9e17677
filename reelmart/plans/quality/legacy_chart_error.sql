-- uses: count_by_gender_genre, avg_by_genre_age, activity_by_hour, avg_by_month
-- uses: rating_grain_dashboard
WITH points AS (
    SELECT 'gender_genre' AS chart, gender AS label_1, genre AS label_2,
           rating_count / sum(rating_count) OVER () AS legacy, NULL::DOUBLE AS sound
    FROM count_by_gender_genre
    UNION ALL
    SELECT 'hour', "hour"::VARCHAR, NULL, rating_count / sum(rating_count) OVER (), NULL
    FROM activity_by_hour
    UNION ALL SELECT 'genre_age', genre, age_group, avg_rating, NULL FROM avg_by_genre_age
    UNION ALL SELECT 'month', month_string, NULL, avg_rating, NULL FROM avg_by_month
    UNION ALL
    SELECT chart, label_1, label_2, NULL,
           if(chart IN ('gender_genre', 'hour'),
              rating_count / sum(rating_count) OVER (PARTITION BY chart), avg_rating)
    FROM rating_grain_dashboard
), measured AS (
    SELECT *, if(chart IN ('gender_genre', 'hour'), 'share', 'avg_rating') AS measure FROM points
)
SELECT *, legacy - sound AS "error"
FROM (
    SELECT chart, label_1, label_2, measure,
           coalesce(max(legacy), if(measure = 'share', 0, NULL)) AS legacy,
           coalesce(max(sound), if(measure = 'share', 0, NULL)) AS sound
    FROM measured
    GROUP BY chart, label_1, label_2, measure
)
