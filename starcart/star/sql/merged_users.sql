WITH sides AS (
    SELECT *, true AS in_batch FROM {{ star/user_rows }}
    UNION ALL SELECT *, false FROM mart_dim_user
)
SELECT user_id, email, created_at, country, min(first_order_date) OVER same_user AS first_order_date,
    CASE
        WHEN bool_and(in_batch) OVER same_user THEN 'inserted'
        WHEN in_batch THEN 'updated'
        ELSE 'kept'
    END AS action
FROM sides
WINDOW same_user AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY in_batch DESC, created_at DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST
) = 1
