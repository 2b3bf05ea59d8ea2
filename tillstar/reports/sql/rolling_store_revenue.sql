-- Each selling day joined to the store's lines of the 28 days that end with it.
SELECT
    selling.store_id, selling.order_date,
    (sum(line.revenue) FILTER (line.order_date = selling.order_date))::DECIMAL(28, 2) AS revenue,
    (sum(line.revenue) FILTER (line.order_date > selling.order_date - 7))::DECIMAL(28, 2) AS revenue_7d,
    sum(line.revenue)::DECIMAL(28, 2) AS revenue_28d,
    count(DISTINCT order_id) AS orders_28d,
    coalesce(sum(profit) / nullif(sum(line.revenue), 0), 0) AS margin_28d
FROM (SELECT DISTINCT store_id, order_date FROM fact_sales) AS selling
JOIN fact_sales AS line
    ON line.store_id = selling.store_id AND line.order_date BETWEEN selling.order_date - 27 AND selling.order_date
GROUP BY selling.store_id, selling.order_date
