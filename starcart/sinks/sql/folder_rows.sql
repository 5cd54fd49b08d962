-- The part of a folder's inventory that does not depend on how files were cut.
SELECT table_name, order_date, count(*) AS row_count
FROM (
    SELECT 'fact_order' AS table_name, order_date FROM mart_fact_order
    UNION ALL SELECT 'dim_user', NULL FROM mart_dim_user
    UNION ALL SELECT 'dim_product', NULL FROM mart_dim_product
)
GROUP BY ALL
