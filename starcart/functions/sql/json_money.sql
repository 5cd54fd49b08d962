CASE WHEN json_type($text) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
THEN TRY_CAST(json_extract_string($text, '$') AS DECIMAL(12, 2)) END
