-- Old and new members numbered afresh, against the published ids.
WITH feed AS ${valid_rows},
rebuilt AS (
    SELECT
        'store' AS dimension, store_id AS old_id,
        printf('STR_%03d', dense_rank() OVER (ORDER BY store, city)) AS new_id, store AS name
    FROM (SELECT store, city FROM dim_store UNION SELECT store, city FROM feed)
    LEFT JOIN dim_store USING (store, city)
    UNION ALL
    SELECT
        'product', product_id, printf('PRD_%04d', dense_rank() OVER (ORDER BY product, category, product_size)), product
    FROM (
        SELECT product, category, product_size FROM dim_product UNION SELECT product, category, product_size FROM feed
    )
    LEFT JOIN dim_product USING (product, category, product_size)
), carried AS (
    SELECT 'store' AS dimension, store_id AS id FROM fact_sales UNION ALL SELECT 'product', product_id FROM fact_sales
)
SELECT
    *,
    (SELECT min(name) FROM rebuilt WHERE dimension = member.dimension AND new_id = member.old_id) AS taken_by,
    (SELECT count(*) FROM carried WHERE dimension = member.dimension AND id = member.old_id) AS fact_lines
FROM rebuilt AS member
WHERE old_id <> new_id
