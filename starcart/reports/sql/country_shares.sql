WITH known AS (
    SELECT * REPLACE (coalesce(total_revenue, 0) AS total_revenue)
    FROM {{ reports/users_by_country }}
    WHERE country IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, country) AS INT) AS position, *,
    total_users / sum(total_users) OVER () AS user_share, printf('%.1f%%', user_share * 100) AS share_label
FROM known
