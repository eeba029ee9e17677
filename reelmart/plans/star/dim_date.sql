-- uses: calendar_keyed_ratings
SELECT DISTINCT dim_date_id, rated_on AS "timestamp",
       year(rated_on) AS "year", month(rated_on) AS "month", day(rated_on) AS "day",
       isodow(rated_on + 1) AS day_of_week,
       dayname(rated_on + 1) AS day_string,
       monthname(rated_on) AS month_string
FROM calendar_keyed_ratings
