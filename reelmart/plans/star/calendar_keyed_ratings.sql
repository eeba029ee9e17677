-- Every ratings row with its date, its time of day and their ranks.
SELECT *,
       dense_rank() OVER (ORDER BY time_of_day NULLS LAST) AS dim_time_id,
       dense_rank() OVER (ORDER BY rated_on NULLS LAST) AS dim_date_id
FROM (
    SELECT *, rated_at::DATE AS rated_on, epoch_us(rated_at) - epoch_us(rated_on) AS time_of_day
    FROM ratings
)
