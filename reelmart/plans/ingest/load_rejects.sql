-- uses: judged_records
SELECT record_id, feed, file_name, record_no, reason, column_name, record_text
FROM judged_records
WHERE reason IS NOT NULL
