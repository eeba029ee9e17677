-- uses: user_versions
SELECT * EXCLUDE (complete), valid_to IS NULL AS is_current
FROM user_versions
WHERE complete
