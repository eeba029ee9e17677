-- One eligible ratings row per id.
-- uses: calendar_keyed_ratings, dim_users
SELECT *
FROM calendar_keyed_ratings
WHERE id IS NOT NULL AND rated_at IS NOT NULL AND user_id IN (SELECT dim_user_id FROM dim_users)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY rated_at DESC, rating DESC NULLS LAST, user_id DESC, movie_id DESC NULLS LAST) = 1
