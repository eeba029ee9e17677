-- uses: judged_records
SELECT file_name, count(*) FILTER (reason IS NULL) AS loaded, count(reason) AS rejected,
       try_cast(sum(numbers[4]) FILTER (reason IS NULL) AS BIGINT) AS rating_sum,
       max(moment) FILTER (reason IS NULL) AS last_rated_at
FROM judged_records
WHERE feed = 'ratings'
GROUP BY file_name
