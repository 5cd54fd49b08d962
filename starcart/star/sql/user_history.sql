WITH cleaned AS (
    SELECT user_id, extracted_at,
        coalesce(nullif(email, ''), 'unknown@example.com') AS email,
        coalesce(nullif(country, ''), 'UNKNOWN') AS country
    FROM user_extracts
    WHERE user_id <> ''
),
observed AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY user_id, extracted_at ORDER BY email DESC, country DESC) = 1
),
changes AS (
    SELECT * FROM observed
    QUALIFY (email, country) IS DISTINCT FROM lag((email, country)) OVER (PARTITION BY user_id ORDER BY extracted_at)
)
SELECT user_id, CAST(row_number() OVER in_time AS INT) AS version_no, email, country,
    extracted_at AS valid_from, lead(extracted_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY extracted_at)
