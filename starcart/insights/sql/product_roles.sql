-- The products that get a category proposed, without the proposal.
SELECT sku, min(nullif(name, '')) AS name, min(category) FILTER (category NOT IN ('', 'UNKNOWN')) AS known_category,
    CASE
        WHEN known_category IS NULL THEN 'unlabeled'
        WHEN right(sku, 1) IN ('0', '1', '2') THEN 'test'
        ELSE 'train'
    END AS role
FROM product_catalog
WHERE sku <> ''
GROUP BY sku
HAVING min(nullif(name, '')) IS NOT NULL
