-- uses: age_bands
SELECT DISTINCT ON (user_id) user_id, as_of, gender, zip_code,
       coalesce(label, 'Unknown') AS age_group, name AS occupation
FROM user_snapshots
LEFT JOIN age_bands ON age BETWEEN lowest AND highest
LEFT JOIN occupations ON occupations.id = occupation_id
WHERE user_id IS NOT NULL
ORDER BY as_of DESC, delivered_on DESC, age DESC NULLS LAST, occupation_id DESC NULLS LAST,
         gender DESC NULLS LAST, zip_code DESC NULLS LAST
