SELECT order_id, created_at, max(amount) AS amount,
    CAST(coalesce(sum(line_total), 0) AS DECIMAL(22, 2)) AS lines_total,
    CAST(max(amount) - lines_total AS DECIMAL(22, 2)) AS difference,
    count(*) AS line_count, count(*) FILTER (price = 0 OR price IS NULL OR line_total IS NULL) AS unpriced_lines
FROM mart_fact_order
GROUP BY order_id, created_at
HAVING difference <> 0
