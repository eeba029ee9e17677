WITH arrivals AS (
    SELECT id, epoch_us(min(rated_at)) AS given
    FROM ratings
    WHERE id IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY id
), delays AS (
    SELECT max(given) OVER (ORDER BY id) - given AS micros FROM arrivals
)
SELECT CASE WHEN micros = 0 THEN 'on_time'
            WHEN micros <= 3600e6 THEN 'hour'
            WHEN micros <= 24 * 3600e6 THEN 'day'
            WHEN micros <= 30 * 24 * 3600e6 THEN 'month'
            ELSE 'longer' END AS bucket,
       count(*) AS rating_count, max(micros) // 1000000 AS max_late_seconds
FROM delays
GROUP BY ALL
