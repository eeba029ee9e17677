-- uses: records_and_repairs as landing_records, judged_records
WITH staged AS (
    SELECT DISTINCT ON (record_id) *, if(record_no = 0, file_name, NULL)::BIGINT AS repair_id
    FROM judged_records
    WHERE reason IS NULL AND record_id IN (SELECT record_id FROM judged_records WHERE record_no > 1)
    ORDER BY repair_id NULLS FIRST
), named AS (
    SELECT *, map(names, numbers) AS number, map(names, texts) AS text
    FROM staged
    JOIN (SELECT feed, list(column_name ORDER BY field_no) AS names FROM feed_fields GROUP BY feed)
        USING (feed)
)
SELECT feed, repair_id, number['id'] AS id, text['name'] AS name, number['age'] AS age,
       text['gender'] AS gender, number['occupation_id'] AS occupation_id,
       text['zip_code'] AS zip_code, text['title'] AS title, text['release_year'] AS release_year,
       number['user_id'] AS user_id, number['movie_id'] AS movie_id, number['genre_id'] AS genre_id,
       text['tags'] AS tags, if(feed = 'tags', moment, NULL) AS created_at,
       number['rating'] AS rating, if(feed = 'ratings', moment, NULL) AS rated_at
FROM named
