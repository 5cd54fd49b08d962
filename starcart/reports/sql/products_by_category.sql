WITH sold AS (
    SELECT category, sku, name, CAST(sum(qty) AS BIGINT) AS total_quantity_sold,
        CAST(sum(line_total) AS DECIMAL(22, 2)) AS total_revenue
    FROM mart_fact_order JOIN mart_dim_product USING (sku)
    GROUP BY ALL
)
SELECT *, row_number() OVER by_revenue AS category_rank
FROM sold
WINDOW by_revenue AS (PARTITION BY category ORDER BY total_revenue DESC NULLS FIRST, sku, name NULLS FIRST)
ORDER BY category NULLS LAST, category_rank
