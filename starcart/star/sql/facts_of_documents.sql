-- The fact rows that the checked documents $text give.
WITH competing AS (SELECT * FROM $text),
kept AS {{ star/winning_versions(competing) }}
SELECT order_id, user_id, sku, qty, price, line_total, amount, currency, order_date,
    CAST(year(order_date) AS INT) AS order_year,
    CAST(month(order_date) AS INT) AS order_month,
    CAST(day(order_date) AS INT) AS order_day,
    created_at, promo_code
FROM {{ star/lines_of_versions(kept) }}
