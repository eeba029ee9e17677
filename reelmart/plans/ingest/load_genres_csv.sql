-- uses: judged_records
SELECT numbers[1] AS id, texts[2] AS name
FROM judged_records
WHERE feed = 'genres' AND reason IS NULL
