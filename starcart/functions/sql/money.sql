-- Price text in cents, or null.
CASE WHEN regexp_full_match($text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN
    CASE WHEN abs(TRY_CAST($text AS DOUBLE)) < 0.001 THEN 0 ELSE TRY_CAST($text AS DECIMAL(12, 2)) END
END
