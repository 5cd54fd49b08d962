WITH tied AS (
    SELECT *,
        list_transform(
            list_filter(items, lambda item: item.sku <> ''),
            lambda item: {'sku': item.sku, 'qty': item.qty, 'price': coalesce(item.price, 0)}
        ) AS lines
    FROM {{ star/checked_feed }}
    WHERE reject_reason IS NULL
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
)
SELECT order_id, created_at, count(*) AS tied_documents,
    count(DISTINCT (user_id, amount, currency, promo_code, lines)) AS variants, min(doc_seq) AS kept_doc_seq
FROM tied
GROUP BY order_id, created_at
HAVING variants > 1
