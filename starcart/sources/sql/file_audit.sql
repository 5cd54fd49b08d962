WITH parsed AS (
    SELECT *, {{ functions/strict_json(content) }} AS value, min(file_id) OVER (PARTITION BY content) AS original
    FROM order_files
)
SELECT file_id,
    CASE
        WHEN value IS NULL THEN 'malformed'
        WHEN json_type(value) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(value) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    CASE WHEN json_type(value) = 'ARRAY' THEN CAST(json_array_length(value) AS BIGINT) END AS document_count,
    coalesce(strlen(content), 0) AS size_bytes,
    CASE WHEN content IS NOT NULL AND original < file_id THEN original END AS copy_of
FROM parsed
