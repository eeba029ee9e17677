-- uses: judged_records
SELECT numbers[1] AS id, numbers[2] AS movie_id, numbers[3] AS genre_id
FROM judged_records
WHERE feed = 'genres_movies' AND reason IS NULL
