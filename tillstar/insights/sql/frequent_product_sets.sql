-- Level by level: extend each frequent set by the later names of the baskets that hold it.
WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT order_id) OVER () AS total FROM ${basket_items}
), holders AS (
    SELECT order_id, [product] AS names, total FROM items
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(names, product) AS longer, items.total
        FROM holders JOIN items USING (order_id)
        WHERE product > names[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, total / 1000)
)
SELECT
    array_to_string(names, ' | ') AS products, len(names) AS set_size,
    count(*) AS baskets, baskets / total AS support
FROM holders
WHERE len(names) > 1
GROUP BY names, total
