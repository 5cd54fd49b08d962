WITH parsed AS (SELECT file_id, {{ functions/strict_json(content) }} AS value FROM order_files),
arrays AS (SELECT file_id, json_extract(value, '$[*]') AS elements FROM parsed WHERE json_type(value) = 'ARRAY')
SELECT file_id, CAST(generate_subscripts(elements, 1) AS INT) AS doc_no, unnest(elements) AS document
FROM arrays
