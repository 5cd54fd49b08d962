WITH buyers AS (SELECT user_id, min(created_at) AS first_order_date FROM {{ star/current_versions }} GROUP BY user_id),
accounts AS (SELECT user_id, email, created_at AS created_text, country FROM user_accounts)
SELECT user_id,
    coalesce(nullif(email, ''), 'unknown@example.com') AS email,
    {{ functions/instant(created_text) }} AS created_at,
    coalesce(nullif(country, ''), 'UNKNOWN') AS country,
    first_order_date
FROM buyers LEFT JOIN accounts USING (user_id)
