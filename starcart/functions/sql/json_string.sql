CASE WHEN json_type($text) = 'VARCHAR' THEN json_extract_string($text, '$') END
