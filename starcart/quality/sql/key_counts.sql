-- The exact counts that the heavy-key sketches estimate.
SELECT key_column, key_value, count(*) AS lines, (SELECT count(*) FROM mart_fact_order) AS total_lines
FROM (SELECT user_id, sku FROM mart_fact_order) UNPIVOT (key_value FOR key_column IN (user_id, sku))
GROUP BY key_column, key_value
