WITH sent AS (
    SELECT doc_seq, document -> '$.order_id' AS order_json, document -> '$.store' AS store_json,
        document -> '$.channel' AS channel_json, document -> '$.shipping.method' AS method_json,
        document -> '$.shipping.fee' AS fee_json
    FROM {{ sources/feed_documents }}
    WHERE json_type(document) = 'OBJECT'
)
SELECT doc_seq,
    {{ functions/json_string(order_json) }} AS order_id,
    {{ functions/json_integer(store_json) }} AS store,
    {{ functions/json_string(channel_json) }} AS channel,
    {{ functions/json_string(method_json) }} AS shipping_method,
    {{ functions/json_money(fee_json) }} AS shipping_fee
FROM sent
