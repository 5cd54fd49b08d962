SELECT sku,
    coalesce(nullif(name, ''), 'Unknown Product') AS name,
    coalesce(nullif(category, ''), 'UNKNOWN') AS category,
    CAST(coalesce({{ functions/money(price) }}, 0) AS DECIMAL(12, 2)) AS price
FROM (SELECT DISTINCT sku FROM {{ star/order_lines }}) LEFT JOIN product_catalog USING (sku)
