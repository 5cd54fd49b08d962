-- The histogram of the column `value` of the relation $text.
WITH bounds AS (
    SELECT min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        if(min(value) = max(value), 1, max(value) - min(value)) AS span
    FROM $text
    HAVING count(value) > 0
)
SELECT CAST(bin AS INT) AS bin,
    CAST(low * 20 + bin * span AS DOUBLE) / 20 AS lower_edge,
    CAST(low * 20 + (bin + 1) * span AS DOUBLE) / 20 AS upper_edge,
    (
        SELECT count(*) FROM $text
        WHERE (value - low) * 20 >= bin * span AND ((value - low) * 20 < (bin + 1) * span OR bin = 19)
    ) AS order_count
FROM (SELECT *, unnest(range(20)) AS bin FROM bounds)
