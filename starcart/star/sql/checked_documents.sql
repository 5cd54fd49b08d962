-- Every document of the relation $text with its typed fields and its reason for rejection.
WITH sent AS (
    SELECT *, document -> '$.order_id' AS order_json, document -> '$.user_id' AS user_json,
        document -> '$.amount' AS amount_json, document -> '$.currency' AS currency_json,
        document -> '$.created_at' AS created_json, document -> '$.items' AS items_json,
        document -> '$.metadata.promo' AS promo_json, json_extract(document, '$.items[*]') AS elements
    FROM $text
),
sent_items AS (
    SELECT *, item -> '$.sku' AS sku_json, item -> '$.qty' AS qty_json, item -> '$.price' AS price_json
    FROM (SELECT doc_seq, generate_subscripts(elements, 1) AS item_no, unnest(elements) AS item FROM sent)
),
typed_items AS (
    SELECT *,
        {{ functions/json_string(sku_json) }} AS sku,
        CASE
            WHEN qty_json IS NULL THEN 0
            WHEN {{ functions/json_number(qty_json) }} % 1 = 0
            THEN TRY_CAST({{ functions/json_number(qty_json) }} AS INT)
        END AS qty,
        {{ functions/json_number(price_json) }} AS written_price,
        {{ functions/json_money(price_json) }} AS price
    FROM sent_items
),
item_lists AS (
    SELECT doc_seq,
        list({'sku': sku, 'qty': qty, 'price': price} ORDER BY item_no) AS items,
        sum(CASE WHEN price IS NOT NULL THEN qty * written_price END) AS items_total,
        bool_or(qty IS NULL) AS has_null_qty,
        bool_or(
            json_type(item) IS DISTINCT FROM 'OBJECT'
            OR ({{ functions/json_given(sku_json) }} AND sku IS NULL)
            OR ({{ functions/json_given(qty_json) }} AND qty IS NULL)
            OR ({{ functions/json_given(price_json) }} AND price IS NULL)
        ) AS has_bad_item
    FROM typed_items
    GROUP BY doc_seq
),
typed AS (
    SELECT *,
        {{ functions/json_string(order_json) }} AS order_id,
        {{ functions/json_string(user_json) }} AS user_id,
        {{ functions/json_string(created_json) }} AS created_text,
        {{ functions/json_string(promo_json) }} AS promo_code,
        CASE WHEN currency_json IS NULL THEN 'USD' ELSE {{ functions/json_string(currency_json) }} END AS currency,
        {{ functions/json_money(amount_json) }} AS sent_amount,
        {{ functions/json_blank(order_json) }} OR {{ functions/json_blank(user_json) }} AS lacks_id,
        NOT {{ functions/json_given(amount_json) }} AS amount_missing
    FROM sent LEFT JOIN item_lists USING (doc_seq)
),
timed AS (SELECT *, {{ functions/instant(created_text) }} AS created_at FROM typed)
SELECT doc_seq, fetched_at, order_id, user_id, created_at, currency, promo_code, items, amount_missing,
    CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
    CASE
        WHEN NOT amount_missing THEN sent_amount
        WHEN items_total > 0 THEN TRY_CAST(items_total AS DECIMAL(12, 2))
    END AS amount,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
        WHEN lacks_id THEN 'missing_id'
        WHEN {{ functions/json_blank(created_json) }} THEN 'missing_created_at'
        WHEN created_at IS NULL THEN 'bad_created_at'
        WHEN {{ functions/json_blank(items_json) }} THEN 'no_items'
        WHEN order_id IS NULL OR user_id IS NULL OR json_type(items_json) <> 'ARRAY' OR has_bad_item
            OR (NOT amount_missing AND sent_amount IS NULL)
            OR ({{ functions/json_given(currency_json) }} AND currency IS NULL) THEN 'bad_type'
        WHEN amount_missing AND has_null_qty THEN 'unrepairable_amount'
    END AS reject_reason
FROM timed
