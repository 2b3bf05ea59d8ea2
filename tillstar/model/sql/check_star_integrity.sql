-- Keys found on only one side of a relationship.
WITH used AS (
    SELECT 'store' AS dimension, store_id AS key_value, revenue FROM fact_sales
    UNION ALL SELECT 'product', product_id, revenue FROM fact_sales
    UNION ALL SELECT 'date', order_date::VARCHAR, revenue FROM fact_sales
), held AS (
    SELECT 'store' AS dimension, store_id AS key_value FROM dim_store
    UNION ALL SELECT 'product', product_id FROM dim_product
    UNION ALL SELECT 'date', order_date::VARCHAR FROM dim_date
)
SELECT dimension, key_value, 'unmapped' AS problem, count(*) AS fact_lines, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM used ANTI JOIN held USING (dimension, key_value)
GROUP BY dimension, key_value
UNION ALL
SELECT dimension, key_value, 'unused', 0, NULL FROM held ANTI JOIN used USING (dimension, key_value)
