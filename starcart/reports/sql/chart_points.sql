WITH days AS (
    SELECT *, row_number() OVER (ORDER BY order_date) AS position, CAST(order_date AS VARCHAR) AS label
    FROM {{ reports/sales_by_day }}
),
months AS (SELECT *, row_number() OVER (ORDER BY month_label) AS position FROM {{ reports/monthly_counts }}),
countries AS {{ reports/country_shares }},
points (chart, position, label, value) AS (
    SELECT 'daily_revenue', position, label, CAST(coalesce(total_revenue, 0) AS DOUBLE) FROM days
    UNION ALL SELECT 'daily_orders', position, label, total_orders FROM days
    UNION ALL SELECT 'top_products', position, label, total_revenue FROM {{ reports/top_products }}
    UNION ALL SELECT 'country_revenue', position, country, total_revenue FROM countries
    UNION ALL SELECT 'country_users', position, country, total_users FROM countries
    UNION ALL SELECT 'country_orders', position, country, total_orders FROM countries
    UNION ALL SELECT 'country_avg_order_value', position, country, avg_order_value FROM countries
    UNION ALL SELECT 'items_histogram', bin + 1, CAST(bin AS VARCHAR), order_count FROM {{ reports/units_histogram }}
    UNION ALL SELECT 'value_histogram', bin + 1, CAST(bin AS VARCHAR), order_count FROM {{ reports/value_histogram }}
    UNION ALL SELECT 'monthly_orders', position, month_label, total_orders FROM months
    UNION ALL SELECT 'top_skus', position, sku, total_qty FROM {{ reports/top_skus }}
)
SELECT chart, CAST(position AS INT) AS position, label, value FROM points
