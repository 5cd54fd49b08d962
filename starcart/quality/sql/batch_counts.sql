WITH checked AS {{ star/checked_feed }},
counted AS (
    SELECT count(*) AS documents, count(reject_reason) AS rejected,
        count(*) - count(reject_reason) - count(DISTINCT order_id) FILTER (reject_reason IS NULL) AS superseded,
        count(DISTINCT order_id) FILTER (reject_reason IS NULL) AS orders,
        (SELECT count(*) FROM {{ star/facts_of_documents(checked) }}) AS fact_rows
    FROM checked
)
SELECT *, rejected / nullif(documents, 0) AS reject_rate, rejected * 10 > documents AS reject_alert,
    fact_rows = 0 AS empty_alert
FROM counted
