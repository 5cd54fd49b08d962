SELECT CAST(row_number() OVER sort_key AS INT) AS position, *, count(*) OVER () AS total_rows
FROM mart_fact_order
WINDOW sort_key AS (
    ORDER BY order_date, order_id, user_id, sku, qty NULLS FIRST, price NULLS FIRST, line_total NULLS FIRST,
        amount NULLS FIRST, currency NULLS FIRST, order_year NULLS FIRST, order_month NULLS FIRST,
        order_day NULLS FIRST, created_at, promo_code NULLS FIRST
)
ORDER BY position
LIMIT 10
