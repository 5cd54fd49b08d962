WITH limits (table_name, column_name, limit_bytes) AS (
    VALUES ('dim_user', 'user_id', 64), ('dim_user', 'email', 255), ('dim_user', 'country', 8),
        ('dim_product', 'sku', 64), ('dim_product', 'name', 255), ('dim_product', 'category', 100),
        ('fact_order', 'order_id', 64), ('fact_order', 'user_id', 64), ('fact_order', 'sku', 64),
        ('fact_order', 'currency', 8), ('fact_order', 'promo_code', 100)
)
SELECT table_name, column_name, limit_bytes, CAST(max(strlen(value)) AS INT) AS max_bytes,
    count(*) FILTER (strlen(value) > limit_bytes) AS rows_over,
    count(DISTINCT value) FILTER (strlen(value) > limit_bytes) AS values_over
FROM limits LEFT JOIN {{ quality/table_cells }} USING (table_name, column_name)
GROUP BY table_name, column_name, limit_bytes
