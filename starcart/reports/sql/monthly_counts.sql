SELECT strftime(order_date, '%Y-%m') AS month_label, count(DISTINCT order_id) AS total_orders
FROM mart_fact_order
GROUP BY month_label
ORDER BY month_label
