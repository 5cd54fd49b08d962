SELECT order_date, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
    CAST(sum(line_total) AS DECIMAL(22, 2)) AS total_revenue, avg(amount) AS avg_order_value
FROM mart_fact_order
GROUP BY order_date
ORDER BY order_date DESC
