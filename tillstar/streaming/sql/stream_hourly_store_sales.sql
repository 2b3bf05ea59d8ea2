-- Sales per store and hour of the order.
SELECT
    store, city, order_date, order_hour, count(*) AS lines, sum(quantity)::BIGINT AS units,
    sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
    count(*) FILTER (received_at > order_date + order_time::TIME + INTERVAL 48 HOURS) AS late_lines
FROM ${valid_rows}
GROUP BY store, city, order_date, order_hour
