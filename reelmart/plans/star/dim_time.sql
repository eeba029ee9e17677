-- uses: calendar_keyed_ratings
SELECT DISTINCT dim_time_id, time_of_day AS "timestamp", hour(rated_at) AS "hour",
       coalesce(strftime(rated_at, '%p'), 'PM') AS am_pm
FROM calendar_keyed_ratings
