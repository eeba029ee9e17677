-- The fields of each feed in file order; a number stands for text of that width.
SELECT feed, len(names) AS field_count, unnest(range(1, len(names) + 1)) AS field_no,
       unnest(names) AS column_name, unnest(types) AS type
FROM (VALUES
    ('age_group', ['id', 'name'], ['integer', '45']),
    ('occupations', ['id', 'name'], ['integer', '255']),
    ('users', ['id', 'age', 'gender', 'occupation_id', 'zip_code'],
              ['integer', 'integer', '1', 'integer', '25']),
    ('movies', ['id', 'title', 'release_year'], ['integer', '255', '4']),
    ('genres', ['id', 'name'], ['integer', '255']),
    ('genres_movies', ['id', 'movie_id', 'genre_id'], ['integer', 'integer', 'integer']),
    ('tags', ['id', 'user_id', 'movie_id', 'tags', 'created_at'],
             ['integer', 'integer', 'integer', '4000', 'timestamp']),
    ('ratings', ['id', 'user_id', 'movie_id', 'rating', 'rated_at'],
                ['integer', 'integer', 'integer', 'integer', 'timestamp'])
) AS feeds(feed, names, types)
