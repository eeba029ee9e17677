-- uses: judged_records
SELECT numbers[1] AS id, numbers[2] AS user_id, numbers[3] AS movie_id, texts[4] AS tags,
       moment AS created_at
FROM judged_records
WHERE feed = 'tags' AND reason IS NULL
