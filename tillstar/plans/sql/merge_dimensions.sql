-- The published members, and the new ones numbered on from the highest id.
WITH feed AS ${valid_rows},
highest AS (
    SELECT
        (
            SELECT coalesce(max(TRY_CAST(regexp_extract(store_id, '^STR_(\d+)$', 1) AS BIGINT)), 0) FROM dim_store
        ) AS store,
        (
            SELECT coalesce(max(TRY_CAST(regexp_extract(product_id, '^PRD_(\d+)$', 1) AS BIGINT)), 0) FROM dim_product
        ) AS product
)
SELECT
    'store' AS dimension, store_id AS member_id, store AS name, city AS parent,
    NULL::VARCHAR AS product_size, false AS is_new
FROM dim_store
UNION ALL
SELECT
    'store', printf('STR_%03d', (SELECT store FROM highest) + row_number() OVER (ORDER BY store, city)),
    *, NULL, true
FROM (SELECT store, city FROM feed EXCEPT SELECT store, city FROM dim_store)
UNION ALL
SELECT 'product', product_id, product, category, product_size, false FROM dim_product
UNION ALL
SELECT
    'product',
    printf('PRD_%04d', (SELECT product FROM highest) + row_number() OVER (ORDER BY product, category, product_size)),
    *,
    true
FROM (SELECT product, category, product_size FROM feed EXCEPT SELECT product, category, product_size FROM dim_product)
