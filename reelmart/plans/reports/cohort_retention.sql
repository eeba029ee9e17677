WITH dated AS (
    SELECT user_id, rated_at,
           date_trunc('month', min(rated_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, rated_at) AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM dated
JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
