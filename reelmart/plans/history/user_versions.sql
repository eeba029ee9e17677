-- The user history as it is known from the deliveries before 2023, and from all (`complete`).
-- uses: age_bands
WITH known AS (
    SELECT true AS complete, * FROM user_snapshots
    UNION ALL
    SELECT false, * FROM user_snapshots WHERE delivered_on < DATE '2023-01-01'
), states AS (
    SELECT complete, user_id, as_of, coalesce(label, 'Unknown') AS age_group, name AS occupation
    FROM known
    LEFT JOIN age_bands ON age BETWEEN lowest AND highest
    LEFT JOIN occupations ON occupations.id = occupation_id
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY complete, user_id, as_of
        ORDER BY delivered_on DESC, age DESC NULLS LAST, occupation_id DESC NULLS LAST) = 1
), changes AS (
    SELECT *
    FROM states
    WINDOW timeline AS (PARTITION BY complete, user_id ORDER BY as_of)
    QUALIFY age_group IS DISTINCT FROM lag(age_group) OVER timeline
         OR occupation IS DISTINCT FROM lag(occupation) OVER timeline
)
SELECT complete, user_id, row_number() OVER timeline AS "version", age_group, occupation,
       as_of AS valid_from, lead(as_of) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY complete, user_id ORDER BY as_of)
