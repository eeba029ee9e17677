SELECT DISTINCT dense_rank() OVER (ORDER BY tags NULLS LAST) AS dim_tags_id, tags AS tag
FROM tags
