WITH winners AS (
    SELECT * FROM {{ star/current_versions }} AS offered
    WHERE NOT EXISTS (
        SELECT 1 FROM mart_fact_order AS line
        WHERE line.order_id = offered.order_id AND line.created_at >= offered.created_at
    )
)
SELECT * FROM mart_fact_order ANTI JOIN winners USING (order_id)
UNION ALL
SELECT * FROM {{ star/facts_of_documents(winners) }}
