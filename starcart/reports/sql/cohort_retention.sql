WITH activity AS (
    SELECT user_id, order_date, min(order_date) OVER (PARTITION BY user_id) AS first_date
    FROM {{ star/latest_version_lines }}
),
counted AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
        CAST(date_diff('month', first_date, order_date) AS INT) AS months_since,
        count(DISTINCT user_id) AS active_users
    FROM activity
    GROUP BY ALL
)
SELECT cohort_month, months_since, max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users, active_users,
    active_users / cohort_users AS retention
FROM counted
