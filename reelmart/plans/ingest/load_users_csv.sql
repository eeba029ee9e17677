-- uses: judged_records
SELECT numbers[1] AS id, numbers[2] AS age, texts[3] AS gender, numbers[4] AS occupation_id,
       texts[5] AS zip_code
FROM judged_records
WHERE feed = 'users' AND reason IS NULL
