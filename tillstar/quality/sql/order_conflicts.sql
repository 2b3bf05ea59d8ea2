-- The orders whose lines disagree about something that an order has only one of.
SELECT
    order_id,
    count(DISTINCT order_date) AS dates,
    count(DISTINCT store_id) AS stores,
    count(DISTINCT payment_method) AS payment_methods,
    count(DISTINCT customer_type) AS customer_types,
    count(*) AS lines,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM fact_sales
GROUP BY order_id
HAVING greatest(dates, stores, payment_methods, customer_types) > 1
