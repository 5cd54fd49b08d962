WITH measured AS (SELECT CAST(total_qty AS DECIMAL(24, 2)) AS value FROM {{ reports/totals_per_order }})
SELECT * FROM {{ reports/twenty_bins(measured) }}
