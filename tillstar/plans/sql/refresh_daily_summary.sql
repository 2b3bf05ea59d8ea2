-- A summary made afresh from the upserted fact.
WITH incoming AS ${latest_deliveries},
touched_dates AS (
    SELECT order_date FROM incoming UNION SELECT order_date FROM fact_sales SEMI JOIN incoming USING (order_id)
)
SELECT
    order_date, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
    order_date IN (SELECT order_date FROM touched_dates) AS touched
FROM ${upsert_orders_into_fact}
GROUP BY order_date
