-- The stored lines of untouched orders, and the latest delivery of all others.
WITH incoming AS ${latest_deliveries},
members AS ${merge_dimensions}
SELECT *, 'kept' AS origin FROM fact_sales ANTI JOIN incoming USING (order_id)
UNION ALL
SELECT
    order_id, order_date, order_time, order_hour, store_id, product_id, quantity,
    unit_price, discount, revenue, cost, profit, payment_method, customer_type,
    if(order_id IN (SELECT order_id FROM fact_sales), 'replaced', 'inserted')
FROM incoming
JOIN (SELECT member_id AS store_id, name AS store, parent AS city FROM members WHERE dimension = 'store')
    USING (store, city)
JOIN (
    SELECT member_id AS product_id, name AS product, parent AS category, product_size
    FROM members
    WHERE dimension = 'product'
) USING (product, category, product_size)
