SELECT order_id, count(*) AS line_count, CAST(coalesce(sum(qty), 0) AS BIGINT) AS total_qty, max(amount) AS order_value
FROM mart_fact_order
GROUP BY order_id
