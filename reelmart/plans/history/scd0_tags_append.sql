SELECT row_number() OVER (ORDER BY load_no, tag NULLS LAST) AS dim_tags_id, tag, load_no
FROM (
    SELECT tags AS tag, min(if(created_at < TIMESTAMP '2024-01-01', 1, 2))::BIGINT AS load_no
    FROM tags
    GROUP BY ALL
)
