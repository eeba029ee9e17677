WITH ids AS (
    SELECT 'age_group' AS table_name, count(*) AS n, count(id) AS filled,
           count(DISTINCT id) AS different FROM age_group
    UNION ALL SELECT 'occupations', count(*), count(id), count(DISTINCT id) FROM occupations
    UNION ALL SELECT 'users', count(*), count(id), count(DISTINCT id) FROM users
    UNION ALL SELECT 'movies', count(*), count(id), count(DISTINCT id) FROM movies
    UNION ALL SELECT 'genres', count(*), count(id), count(DISTINCT id) FROM genres
    UNION ALL SELECT 'genres_movies', count(*), count(id), count(DISTINCT id) FROM genres_movies
    UNION ALL SELECT 'tags', count(*), count(id), count(DISTINCT id) FROM tags
    UNION ALL SELECT 'ratings', count(*), count(id), count(DISTINCT id) FROM ratings
)
SELECT table_name, 'id' AS column_name, 'null_key' AS kind, n - filled AS violations FROM ids
UNION ALL SELECT table_name, 'id', 'duplicate_key', filled - different FROM ids
UNION ALL SELECT 'users', 'occupation_id', 'orphan', count(occupation_id)
          FROM users ANTI JOIN occupations ON occupations.id = occupation_id
UNION ALL SELECT 'genres_movies', 'movie_id', 'orphan', count(movie_id)
          FROM genres_movies ANTI JOIN movies ON movies.id = movie_id
UNION ALL SELECT 'genres_movies', 'genre_id', 'orphan', count(genre_id)
          FROM genres_movies ANTI JOIN genres ON genres.id = genre_id
UNION ALL SELECT 'ratings', 'user_id', 'orphan', count(user_id)
          FROM ratings ANTI JOIN users ON users.id = user_id
UNION ALL SELECT 'ratings', 'movie_id', 'orphan', count(movie_id)
          FROM ratings ANTI JOIN movies ON movies.id = movie_id
