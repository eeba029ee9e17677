-- uses: normalised_tags
WITH counted AS (
    SELECT movie_id, normal_form AS tag, count(DISTINCT user_id) AS taggers
    FROM normalised_tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND normal_form <> ''
    GROUP BY ALL
), scored AS (
    SELECT *, taggers * ln(count(DISTINCT movie_id) OVER () / count(*) OVER (PARTITION BY tag))
                  AS score
    FROM counted
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, tag) AS "position",
       tag, taggers, score
FROM scored
QUALIFY "position" <= 5
