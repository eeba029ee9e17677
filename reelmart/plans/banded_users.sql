-- Every users row with its age band.
-- uses: age_bands
SELECT users.*, coalesce(label, 'Unknown') AS age_group
FROM users
LEFT JOIN age_bands ON age BETWEEN lowest AND highest
