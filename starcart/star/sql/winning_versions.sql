-- The version that counts for each order among the checked documents $text.
SELECT *
FROM $text
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, doc_seq) = 1
