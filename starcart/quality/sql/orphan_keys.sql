SELECT key_column, key_value, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    CAST(sum(line_total) AS DECIMAL(22, 2)) AS revenue, min(order_date) AS first_date, max(order_date) AS last_date
FROM (
    SELECT 'user_id' AS key_column, user_id AS key_value, * FROM mart_fact_order ANTI JOIN mart_dim_user USING (user_id)
    UNION ALL
    SELECT 'sku', sku, * FROM mart_fact_order ANTI JOIN mart_dim_product USING (sku)
)
GROUP BY key_column, key_value
