SELECT sale.sku, count(*) AS line_count, count(*) FILTER (sale.price < listed.price) AS discounted_lines,
    CAST(sum(qty * CAST(listed.price AS DECIMAL(26, 2))) AS DECIMAL(22, 2)) AS list_revenue,
    CAST(sum(qty * CAST(sale.price AS DECIMAL(26, 2))) AS DECIMAL(22, 2)) AS paid_revenue,
    CAST(list_revenue - paid_revenue AS DOUBLE) / CAST(list_revenue AS DOUBLE) AS discount_rate
FROM mart_fact_order AS sale
JOIN {{ star/product_history }} AS listed
    ON sale.sku = listed.sku AND valid_from <= created_at AND (valid_to > created_at OR valid_to IS NULL)
WHERE currency = 'USD' AND qty > 0 AND sale.price > 0 AND listed.price > 0
GROUP BY sale.sku
