-- uses: judged_records
SELECT numbers[1] AS id, numbers[2] AS user_id, numbers[3] AS movie_id, numbers[4] AS rating,
       moment AS rated_at
FROM judged_records
WHERE feed = 'ratings' AND reason IS NULL
