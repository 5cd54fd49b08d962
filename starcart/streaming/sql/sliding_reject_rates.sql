WITH spread AS (
    SELECT reject_reason, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') - to_hours(unnest(range(6))) AS utc_start
    FROM {{ star/checked_feed }}
)
SELECT utc_start AT TIME ZONE 'UTC' AS period_start, (utc_start + INTERVAL 6 HOUR) AT TIME ZONE 'UTC' AS period_end,
    count(*) AS documents, count(reject_reason) AS rejected, rejected / documents AS reject_rate,
    rejected * 10 > documents AS alert
FROM spread
GROUP BY utc_start
