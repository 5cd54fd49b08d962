SELECT doc_seq, order_id, user_id, amount, currency, created_at, CAST(len(items) AS INT) AS item_count, promo_code
FROM {{ star/checked_feed }}
WHERE reject_reason IS NULL
