-- Every exported data record with its field values and, if it is bad, the reason.
-- uses: feed_fields
WITH tokenised AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS tokens
    FROM landing_records
    WHERE record_no <> 1
), texts AS (
    SELECT tokenised.*, field_count, field_no, column_name, type, tokens[field_no] AS token,
           CASE WHEN starts_with(token, '"') THEN replace(token[2:-2], '""', '"')
                WHEN token NOT IN ('', '\N') THEN token END AS text
    FROM tokenised
    JOIN feed_fields USING (feed)
), typed AS (
    SELECT *,
           CASE WHEN type = 'integer' AND regexp_full_match(text, '[+-]?\d+(\.\d+)?')
                THEN try_cast(round(try_cast(regexp_extract(text, '^[+-]?\d+(\.\d)?')
                                             AS DECIMAL(38, 1))) AS BIGINT) END AS number,
           CASE WHEN type = 'timestamp' AND text NOT LIKE '0000%' AND regexp_full_match(
                         text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
                THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM texts
), judged AS (
    SELECT *,
           CASE WHEN len(tokens) <> field_count THEN 'field_count'
                WHEN text IS NULL THEN NULL
                WHEN type = 'integer' AND number IS NULL THEN 'bad_integer'
                WHEN type = 'timestamp' AND moment IS NULL THEN 'bad_timestamp'
                WHEN length(text) > try_cast(type AS INTEGER) THEN 'too_long' END AS problem
    FROM typed
)
SELECT record_id, feed, file_name, record_no, record_text,
       arg_min(problem, field_no) FILTER (problem IS NOT NULL) AS reason,
       arg_min(column_name, field_no) FILTER (problem <> 'field_count') AS column_name,
       list(text ORDER BY field_no) AS texts,
       list(number ORDER BY field_no) AS numbers,
       max(moment) AS moment
FROM judged
GROUP BY record_id, feed, file_name, record_no, record_text
