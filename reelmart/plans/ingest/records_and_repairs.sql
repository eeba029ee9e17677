-- The exported records, and each repair as a record 0 that has the repair's id for a file name.
SELECT * FROM main.landing_records
UNION ALL
SELECT record_id, feed, repair_id::VARCHAR, 0, record_repairs.record_text
FROM record_repairs
JOIN main.landing_records USING (record_id)
