-- The item lines of the purchases $text.
SELECT *, item.sku AS sku, item.qty AS qty, CAST(coalesce(item.price, 0) AS DECIMAL(12, 2)) AS price,
    item.price IS NULL AS price_missing,
    TRY_CAST(item.qty * CAST(coalesce(item.price, 0) AS DECIMAL(26, 2)) AS DECIMAL(12, 2)) AS line_total
FROM (SELECT *, CAST(generate_subscripts(items, 1) AS INT) AS item_no, unnest(items) AS item FROM $text)
WHERE item.sku <> ''
