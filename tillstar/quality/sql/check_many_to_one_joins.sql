-- Each lookup really carried out, and its rows counted.
WITH feed AS ${trimmed_cells},
joined AS (
    SELECT 'store' AS lookup, store_id AS found FROM feed LEFT JOIN dim_store USING (store)
    UNION ALL SELECT 'store_city', store_id FROM feed LEFT JOIN dim_store USING (store, city)
    UNION ALL SELECT 'product', product_id FROM feed LEFT JOIN dim_product USING (product)
    UNION ALL SELECT 'product_category_size', product_id
        FROM feed LEFT JOIN dim_product USING (product, category, product_size)
    UNION ALL SELECT 'city', city_regions.city FROM feed LEFT JOIN city_regions ON feed.city = city_regions.city
), repeated AS (
    SELECT 'store' AS lookup FROM dim_store GROUP BY store HAVING count(*) > 1
    UNION ALL SELECT 'store_city' FROM dim_store GROUP BY store, city HAVING count(*) > 1
    UNION ALL SELECT 'product' FROM dim_product GROUP BY product HAVING count(*) > 1
    UNION ALL
    SELECT 'product_category_size' FROM dim_product GROUP BY product, category, product_size HAVING count(*) > 1
    UNION ALL SELECT 'city' FROM city_regions GROUP BY city HAVING count(city) > 1
)
SELECT
    name AS lookup,
    (SELECT count(*) FROM repeated WHERE lookup = name) AS repeated_keys,
    name IN (SELECT lookup FROM repeated) AS refused,
    (SELECT count(*) FROM joined WHERE lookup = name AND found IS NULL) AS unmatched_rows,
    (SELECT count(*) FROM joined WHERE lookup = name) AS joined_rows
FROM (SELECT unnest(['store', 'store_city', 'product', 'product_category_size', 'city']) AS name)
