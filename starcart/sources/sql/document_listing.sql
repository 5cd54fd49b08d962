WITH sent AS (
    SELECT file_id, doc_no, document -> '$.order_id' AS order_json, document -> '$.user_id' AS user_json,
        document -> '$.currency' AS currency_json, document -> '$.created_at' AS created_json,
        document -> '$.amount' AS amount_json, document -> '$.items' AS items_json
    FROM {{ sources/file_documents }}
)
SELECT file_id, doc_no,
    {{ functions/json_string(order_json) }} AS order_id,
    {{ functions/json_string(user_json) }} AS user_id,
    {{ functions/json_string(currency_json) }} AS currency,
    {{ functions/json_string(created_json) }} AS created_text,
    {{ functions/json_money(amount_json) }} AS amount,
    CASE WHEN json_type(items_json) = 'ARRAY' THEN CAST(json_array_length(items_json) AS INT) END AS item_count
FROM sent
