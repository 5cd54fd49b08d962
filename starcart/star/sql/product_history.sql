WITH cleaned AS (
    SELECT sku, extracted_at,
        coalesce(nullif(name, ''), 'Unknown Product') AS name,
        coalesce(nullif(category, ''), 'UNKNOWN') AS category,
        CAST(coalesce({{ functions/money(price) }}, 0) AS DECIMAL(12, 2)) AS price
    FROM product_extracts
    WHERE sku <> ''
),
observed AS (
    SELECT *, (name, category, price) AS state FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY sku, extracted_at ORDER BY price DESC, name DESC, category DESC) = 1
),
changes AS (
    SELECT * FROM observed QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY extracted_at)
)
SELECT sku, CAST(row_number() OVER in_time AS INT) AS version_no, name, category, price,
    extracted_at AS valid_from, lead(extracted_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY sku ORDER BY extracted_at)
