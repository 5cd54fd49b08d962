SELECT order_id, sku, created_at, CAST(sum(qty) AS BIGINT) AS qty,
    CAST(sum(line_total) AS DECIMAL(22, 2)) AS line_total, count(*) AS merged_lines
FROM {{ star/latest_version_lines }}
GROUP BY ALL
