WITH arrivals AS (
    SELECT order_date, epoch_us(min(fetched_at)) AS arrived
    FROM {{ star/checked_feed }}
    WHERE reject_reason IS NULL
    GROUP BY order_id, created_at, order_date
),
marked AS (
    SELECT *, max(order_date) OVER (ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM arrivals
)
SELECT CAST(greatest(mark - order_date, 0) AS INT) AS days_behind, count(*) AS versions,
    sum(count(*)) OVER (ORDER BY days_behind) / sum(count(*)) OVER () AS covered_share
FROM marked
GROUP BY days_behind
