-- uses: normalised_tags
SELECT *, count(*) OVER (PARTITION BY normal_form) AS variants,
       first_value(tag) OVER (PARTITION BY normal_form ORDER BY uses DESC, tag) AS preferred
FROM (
    SELECT tags AS tag, normal_form, count(*) AS uses
    FROM normalised_tags
    WHERE tags IS NOT NULL
    GROUP BY ALL
)
