-- uses: loaded_feeds, count_by_gender_genre, avg_by_release_year, activity_by_hour
-- uses: avg_by_month, avg_by_genre_age
SELECT 'count_by_gender_genre' AS chart,
       row_number() OVER (ORDER BY gender, rating_count DESC, genre) AS "position",
       gender AS label_1, genre AS label_2, rating_count::DOUBLE AS "value"
FROM count_by_gender_genre
UNION ALL
SELECT 'avg_by_release_year', row_number() OVER (ORDER BY release_year), release_year, NULL,
       avg_rating
FROM avg_by_release_year
UNION ALL
SELECT 'activity_by_hour', row_number() OVER (ORDER BY "hour"), "hour"::VARCHAR, NULL, rating_count
FROM activity_by_hour
UNION ALL
SELECT 'avg_by_month', row_number() OVER (ORDER BY strptime(month_string, '%B')), month_string,
       NULL, avg_rating
FROM avg_by_month
UNION ALL
SELECT 'avg_by_genre_age', row_number() OVER (ORDER BY genre, age_group), genre, age_group,
       avg_rating
FROM avg_by_genre_age
