WITH columns AS (
    SELECT 'dim_user' AS table_name, column_name FROM (DESCRIBE mart_dim_user)
    UNION ALL SELECT 'dim_product', column_name FROM (DESCRIBE mart_dim_product)
    UNION ALL SELECT 'fact_order', column_name FROM (DESCRIBE mart_fact_order)
),
placeholders (column_name, placeholder) AS (
    VALUES ('email', 'unknown@example.com'), ('country', 'UNKNOWN'), ('name', 'Unknown Product'),
        ('category', 'UNKNOWN'), ('price', '0.00'), ('qty', '0')
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    count(cells.table_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    count(*) FILTER (value = placeholder) AS default_count
FROM columns
LEFT JOIN placeholders USING (column_name)
LEFT JOIN {{ quality/table_cells }} AS cells USING (table_name, column_name)
GROUP BY ALL
