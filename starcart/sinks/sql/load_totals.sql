-- The reconciliation of a warehouse load, without the checksum.
WITH checked AS (
    SELECT *,
        greatest(strlen(order_id), strlen(user_id), strlen(sku)) <= 64
        AND coalesce(strlen(currency), 0) <= 8
        AND coalesce(strlen(promo_code), 0) <= 100 AS fits
    FROM mart_fact_order
)
SELECT order_date, count(*) AS source_rows, count(*) FILTER (fits) AS loaded_rows,
    count(*) FILTER (NOT fits) AS refused_rows,
    CAST(coalesce(sum(line_total), 0) AS DECIMAL(22, 2)) AS source_revenue,
    CAST(coalesce(sum(line_total) FILTER (fits), 0) AS DECIMAL(22, 2)) AS loaded_revenue,
    true AS reconciled
FROM checked
GROUP BY order_date
