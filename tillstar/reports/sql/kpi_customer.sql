-- The customer cards.
SELECT
    count(DISTINCT order_id) AS customers,
    count(DISTINCT order_id) FILTER (customer_type = 'Returning') AS retained,
    count(DISTINCT order_id) FILTER (customer_type = 'New') AS acquired,
    coalesce(count(*) / nullif(customers, 0), 1) AS purchase_frequency,
    avg(revenue) AS average_spend
FROM fact_sales
