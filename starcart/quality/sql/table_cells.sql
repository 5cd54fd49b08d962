-- Every value of the three tables as text, by table and column.
SELECT 'dim_user' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM mart_dim_user)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_product', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM mart_dim_product)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_order', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM mart_fact_order)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
