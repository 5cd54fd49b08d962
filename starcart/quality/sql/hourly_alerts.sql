WITH pulls AS (
    SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS utc_hour, reject_reason,
        len(list_filter(items, lambda item: item.sku <> '')) AS lines,
        row_number() OVER (PARTITION BY utc_hour, order_id, reject_reason ORDER BY created_at DESC, doc_seq) AS place
    FROM {{ star/checked_feed }}
),
hours AS (SELECT unnest(generate_series(min(utc_hour), max(utc_hour), INTERVAL 1 HOUR)) AS utc_hour FROM pulls)
SELECT utc_hour AT TIME ZONE 'UTC' AS hour_start, count(place) AS documents, count(reject_reason) AS rejected,
    rejected / nullif(documents, 0) AS reject_rate,
    CAST(coalesce(sum(lines) FILTER (reject_reason IS NULL AND place = 1), 0) AS BIGINT) AS fact_rows,
    rejected * 10 > documents AS reject_alert, fact_rows = 0 AS empty_alert
FROM hours LEFT JOIN pulls USING (utc_hour)
GROUP BY utc_hour
