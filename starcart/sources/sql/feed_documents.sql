SELECT doc_seq, fetched_at, {{ functions/strict_json(payload) }} AS document
FROM order_feed
