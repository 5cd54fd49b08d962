WITH sold AS (SELECT sku, CAST(coalesce(sum(qty), 0) AS BIGINT) AS total_qty FROM mart_fact_order GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY total_qty DESC, sku) AS INT) AS position, *
FROM sold
ORDER BY position
LIMIT 10
