-- uses: selected_ratings, dim_tags
SELECT DISTINCT selected_ratings.id AS fact_rating_id, dim_tags_id
FROM selected_ratings
JOIN tags USING (user_id, movie_id)
JOIN dim_tags ON tag = tags.tags
