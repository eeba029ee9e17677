-- uses: scd0_tags_append
SELECT new_id, old_id, tag,
       CASE WHEN old_id IS NULL THEN 'added' WHEN old_id = new_id THEN 'kept' ELSE 'moved' END
           AS status
FROM (
    SELECT row_number() OVER (ORDER BY tag NULLS LAST) AS new_id,
           if(load_no = 1, dim_tags_id, NULL) AS old_id, tag
    FROM scd0_tags_append
)
