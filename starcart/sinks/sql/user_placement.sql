-- Each user's rows in the bucketed tables, without the bucket's number.
SELECT user_id, count(*) AS line_count, min(order_date) AS first_date, max(order_date) AS last_date,
    (SELECT count(*) FROM mart_dim_user AS users WHERE users.user_id = facts.user_id) AS dim_rows
FROM mart_fact_order AS facts
GROUP BY user_id
