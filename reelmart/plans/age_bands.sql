-- The warehouse's age bands with their inclusive bounds.
SELECT *
FROM (VALUES
    ('Under 18', -9223372036854775808, 17),
    ('18-24', 18, 24),
    ('25-34', 25, 34),
    ('35-44', 35, 44),
    ('45-54', 45, 54),
    ('55+', 55, 9223372036854775807)
) AS bands(label, lowest, highest)
