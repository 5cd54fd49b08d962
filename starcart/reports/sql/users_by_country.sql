SELECT country, count(DISTINCT user_id) AS total_users, count(DISTINCT order_id) AS total_orders,
    CAST(sum(line_total) AS DECIMAL(22, 2)) AS total_revenue, avg(amount) AS avg_order_value
FROM mart_dim_user LEFT JOIN mart_fact_order USING (user_id)
GROUP BY country
ORDER BY total_revenue DESC NULLS FIRST, country NULLS LAST
