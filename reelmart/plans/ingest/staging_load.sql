-- uses: judged_records
SELECT feed,
       (SELECT count(DISTINCT file_name) FROM landing_records WHERE feed = feeds.feed) AS files,
       count(record_id) AS records,
       count(record_id) FILTER (reason IS NULL) AS loaded,
       count(reason) AS rejected
FROM (SELECT DISTINCT feed FROM feed_fields) AS feeds
LEFT JOIN judged_records USING (feed)
GROUP BY feeds.feed
