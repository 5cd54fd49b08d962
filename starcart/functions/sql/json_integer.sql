CASE WHEN json_type($text) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string($text, '$') AS BIGINT) END
