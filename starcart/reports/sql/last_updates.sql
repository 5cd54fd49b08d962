SELECT DISTINCT ON (order_id, user_id) order_id, user_id, created_at AS last_updated
FROM mart_fact_order
ORDER BY created_at DESC
