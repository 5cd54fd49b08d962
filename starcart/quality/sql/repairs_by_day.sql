SELECT order_date, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (amount_missing AND amount IS NOT NULL) AS amounts_computed,
    count(DISTINCT order_id) FILTER (amount_missing AND amount IS NULL) AS amounts_unknown,
    count(*) FILTER (coalesce(item.sku, '') = '') AS items_without_sku,
    count(*) FILTER (item.sku <> '' AND item.price IS NULL) AS lines_without_price,
    count(*) FILTER (item.sku <> '' AND item.qty IS NULL) AS lines_without_qty
FROM (SELECT *, unnest(items) AS item FROM {{ star/current_versions }})
GROUP BY order_date
