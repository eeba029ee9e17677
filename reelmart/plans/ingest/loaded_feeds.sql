-- Puts the loaded CSV feeds in place of the source tables for all files used after this one.
-- uses: load_ratings_csv as ratings, load_tags_csv as tags, load_users_csv as users
-- uses: load_movies_csv as movies, load_genres_csv as genres
-- uses: load_occupations_csv as occupations, load_genre_links_csv as genres_movies
SELECT DISTINCT feed FROM feed_fields
