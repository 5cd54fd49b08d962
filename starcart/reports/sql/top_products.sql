WITH sold AS (
    SELECT category, sku, name, coalesce(total_quantity_sold, 0) AS total_qty,
        coalesce(total_revenue, 0) AS total_revenue
    FROM {{ reports/products_by_category }}
    WHERE name IS NOT NULL AND category IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, sku, category, name) AS INT) AS position, *,
    name || ' (' || category || ')' AS label, format('${:,.2f}', CAST(total_revenue AS DOUBLE)) AS revenue_label
FROM sold
ORDER BY position
LIMIT 10
