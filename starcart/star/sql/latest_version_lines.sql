SELECT * FROM mart_fact_order QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
