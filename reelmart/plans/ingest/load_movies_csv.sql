-- uses: judged_records
SELECT numbers[1] AS id, texts[2] AS title, texts[3] AS release_year
FROM judged_records
WHERE feed = 'movies' AND reason IS NULL
