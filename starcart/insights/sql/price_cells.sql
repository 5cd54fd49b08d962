-- The cells that get a price estimated, without the estimate.
SELECT sku, currency, strftime(order_date, '%Y-%m') AS month_label,
    count(*) FILTER (price IS NULL OR price <= 0) AS unpriced_lines,
    count(*) FILTER (price > 0 AND order_id LIKE '%0') AS test_lines
FROM mart_fact_order
GROUP BY ALL
