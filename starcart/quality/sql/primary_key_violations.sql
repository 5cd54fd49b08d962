SELECT *
FROM (
    SELECT 'fact_order' AS table_name, order_id AS key_1, sku AS key_2, count(*) AS row_count,
        count(DISTINCT line) AS distinct_rows
    FROM mart_fact_order AS line GROUP BY order_id, sku
    UNION ALL
    SELECT 'dim_user', user_id, NULL, count(*), count(DISTINCT buyer) FROM mart_dim_user AS buyer GROUP BY user_id
    UNION ALL
    SELECT 'dim_product', sku, NULL, count(*), count(DISTINCT product) FROM mart_dim_product AS product GROUP BY sku
)
WHERE row_count > 1
