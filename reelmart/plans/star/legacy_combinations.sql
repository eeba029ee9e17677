-- The row combinations behind the legacy fact table, with everything that their keys point to.
-- uses: calendar_keyed_ratings, dim_users, dim_genres, dim_tags
WITH links AS (
    SELECT movie_id, dim_genres.* FROM genres_movies, dim_genres WHERE dim_genres_id = genre_id
), tag_rows AS (
    SELECT movie_id AS id, dim_tags.* FROM tags, dim_tags WHERE dim_tags_id = tags.id
)
SELECT *
FROM calendar_keyed_ratings
JOIN tag_rows USING (id)
JOIN links USING (movie_id)
JOIN (SELECT dim_user_id AS user_id FROM dim_users) USING (user_id)
WHERE rated_at IS NOT NULL
