WITH documents AS (SELECT * FROM {{ sources/feed_documents }} WHERE json_type(document) = 'OBJECT'),
objects AS (
    SELECT doc_seq, fetched_at, 'order' AS scope, document AS object FROM documents
    UNION ALL SELECT doc_seq, fetched_at, 'metadata', document -> '$.metadata' FROM documents
    UNION ALL SELECT doc_seq, fetched_at, 'item', unnest(json_extract(document, '$.items[*]')) FROM documents
),
fields AS (
    SELECT doc_seq, fetched_at, scope, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT scope, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(DISTINCT doc_seq) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
