WITH texts AS (
    SELECT doc_seq, document ->> '$.created_at' AS created_text
    FROM {{ sources/feed_documents }}
    WHERE json_type(document, '$.created_at') = 'VARCHAR'
),
instants AS (SELECT *, {{ functions/instant(created_text) }} AS created_at FROM texts)
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
    CAST(year(order_date) AS INT) AS order_year,
    CAST(month(order_date) AS INT) AS order_month,
    CAST(day(order_date) AS INT) AS order_day,
    strftime(order_date, '%Y-%m') AS month_label
FROM instants
