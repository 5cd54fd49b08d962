WITH sides AS (
    SELECT *
    FROM (SELECT *, true AS in_batch FROM {{ star/product_rows }} UNION ALL SELECT *, false FROM mart_dim_product)
    QUALIFY row_number() OVER (
        PARTITION BY sku, in_batch ORDER BY price DESC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST
    ) = 1
),
batch AS (SELECT * EXCLUDE (in_batch) FROM sides WHERE in_batch),
kept AS (SELECT * EXCLUDE (in_batch) FROM sides WHERE NOT in_batch)
SELECT batch.*,
    CASE
        WHEN kept.sku IS NULL THEN 'inserted'
        WHEN batch.name = kept.name AND batch.category = kept.category AND batch.price = kept.price THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM batch LEFT JOIN kept ON batch.sku = kept.sku
UNION ALL
SELECT *, 'kept' FROM kept ANTI JOIN batch USING (sku)
