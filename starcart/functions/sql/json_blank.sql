-- Whether a JSON value is absent, null, false, zero or empty.
coalesce(CAST($text AS VARCHAR) IN ('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}'), true)
