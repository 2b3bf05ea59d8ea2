-- Brute force: compare every unknown member with every known one that has the same other attributes.
WITH feed AS ${valid_rows},
known AS (
    SELECT 'store' AS dimension, store AS name, city AS parent, NULL::VARCHAR AS product_size, store_id AS id
    FROM dim_store
    UNION ALL SELECT 'product', product, category, product_size, product_id FROM dim_product
), unknown AS (
    SELECT 'store' AS dimension, store AS name, city AS parent, NULL::VARCHAR AS product_size, count(*) AS lines
    FROM feed ANTI JOIN dim_store USING (store, city)
    GROUP BY ALL
    UNION ALL
    SELECT 'product', product, category, product_size, count(*)
    FROM feed ANTI JOIN dim_product USING (product, category, product_size)
    GROUP BY ALL
), members AS (
    SELECT
        *, lower(name) AS folded, [dimension, lower(parent), lower(coalesce(product_size, ''))] AS context,
        list_transform(range(length(lower(name))), lambda i: lower(name)[:i] || lower(name)[i + 2:]) AS deletions
    FROM (FROM known UNION ALL BY NAME FROM unknown)
), compared AS (
    SELECT a.dimension, a.name, a.parent, a.product_size, a.lines, b.id, CASE
        WHEN a.folded = b.folded THEN 0
        WHEN list_contains(a.deletions, b.folded) OR list_contains(b.deletions, a.folded) THEN 1
        WHEN list_contains(list_transform(a.deletions, lambda rest, i: rest = b.deletions[i]), true) THEN 1
    END AS distance
    FROM members AS a
    LEFT JOIN (FROM members WHERE id IS NOT NULL) AS b USING (context)
    WHERE a.id IS NULL
)
SELECT
    dimension, name, parent, product_size, lines,
    first(id ORDER BY distance, id) FILTER (distance IS NOT NULL) AS suggested_id,
    min(distance)::BIGINT AS edits
FROM compared
GROUP BY ALL
