WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM mart_fact_order
)
SELECT order_date, count(order_id) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT sku) AS sku_count, line_count = 0 AS is_missing
FROM days LEFT JOIN mart_fact_order USING (order_date)
GROUP BY order_date
