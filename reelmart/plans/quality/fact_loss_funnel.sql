-- uses: dim_users, dim_genres, dim_tags
WITH staged AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM ratings
), with_user AS (
    SELECT staged.* FROM staged JOIN dim_users ON dim_user_id = user_id
), with_time AS (
    SELECT * FROM with_user WHERE rated_at IS NOT NULL
), with_link AS (
    SELECT with_time.*, genre_id FROM with_time JOIN genres_movies USING (movie_id)
), with_genre AS (
    SELECT * FROM with_link WHERE genre_id IN (SELECT dim_genres_id FROM dim_genres)
), with_tag_row AS (
    SELECT row_no, tags.id AS tag_row FROM with_genre JOIN tags ON tags.movie_id = with_genre.id
), with_tag AS (
    SELECT * FROM with_tag_row WHERE tag_row IN (SELECT dim_tags_id FROM dim_tags)
)
SELECT 0::BIGINT AS stage_no, 'staged' AS stage, count(*) AS joined_rows,
       count(DISTINCT row_no) AS ratings_left FROM staged
UNION ALL SELECT 1, 'user', count(*), count(DISTINCT row_no) FROM with_user
UNION ALL SELECT 2, 'time', count(*), count(DISTINCT row_no) FROM with_time
UNION ALL SELECT 3, 'genre_link', count(*), count(DISTINCT row_no) FROM with_link
UNION ALL SELECT 4, 'genre_key', count(*), count(DISTINCT row_no) FROM with_genre
UNION ALL SELECT 5, 'tag_row', count(*), count(DISTINCT row_no) FROM with_tag_row
UNION ALL SELECT 6, 'tag_key', count(*), count(DISTINCT row_no) FROM with_tag
