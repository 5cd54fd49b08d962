WITH kept AS {{ star/current_versions }}
SELECT order_id, item_no, user_id, created_at, sku, qty, price, price_missing, line_total
FROM {{ star/lines_of_versions(kept) }}
