-- A JSON number with up to eighteen decimals, or null.
CASE WHEN json_type($text) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
THEN TRY_CAST(json_extract_string($text, '$') AS DECIMAL(38, 18)) END
