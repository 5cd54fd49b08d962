SELECT order_id, facts.user_id, facts.sku, created_at, line_total,
    users.version_no AS user_version_no, country, products.version_no AS product_version_no, category
FROM mart_fact_order AS facts
ASOF LEFT JOIN {{ star/user_history }} AS users ON facts.user_id = users.user_id AND created_at >= users.valid_from
ASOF LEFT JOIN {{ star/product_history }} AS products ON facts.sku = products.sku AND created_at >= products.valid_from
