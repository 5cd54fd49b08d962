SELECT order_id, doc_seq, user_id, amount, currency, created_at, CAST(len(items) AS INT) AS item_count, promo_code
FROM {{ star/current_versions }}
