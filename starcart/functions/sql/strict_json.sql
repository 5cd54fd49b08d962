-- Text as JSON if it is exactly one strict value. DuckDB alone would allow trailing commas, NaN and Infinity.
CASE WHEN json_valid($text)
    AND NOT regexp_matches(regexp_replace($text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
THEN TRY_CAST($text AS JSON) END
