-- The days on which a store's highest price for a product changed, each valid until the next.
WITH daily AS (
    SELECT store_id, product_id, order_date AS valid_from, max(unit_price) AS list_price
    FROM fact_sales
    WHERE unit_price > 0
    GROUP BY ALL
), changes AS (
    SELECT today.*, earlier.list_price AS previous_price
    FROM daily AS today
    ASOF LEFT JOIN daily AS earlier
        ON today.store_id = earlier.store_id
        AND today.product_id = earlier.product_id
        AND today.valid_from > earlier.valid_from
    WHERE today.list_price IS DISTINCT FROM earlier.list_price
)
SELECT
    store_id, product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY store_id, product_id ORDER BY valid_from) - 1 AS valid_to,
    list_price, previous_price
FROM changes
