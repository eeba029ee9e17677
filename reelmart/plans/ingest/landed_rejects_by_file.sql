-- uses: load_rejects
SELECT feed, file_name, reason, column_name, count(*) AS rejected
FROM load_rejects
GROUP BY ALL
