SELECT movie_id,
       count(*) FILTER (rating = 1) AS stars_1,
       count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3,
       count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS off_scale,
       quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q3,
       stddev_samp(rating) AS stddev
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id
