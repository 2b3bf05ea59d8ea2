-- The measures under every selection, also one without lines.
WITH totals AS (
    SELECT
        selection_id,
        sum(revenue)::DECIMAL(28, 2) AS revenue,
        sum(profit)::DECIMAL(28, 2) AS profit,
        sum(quantity)::BIGINT AS units,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (customer_type = 'Returning') AS retained,
        count(DISTINCT order_id) FILTER (customer_type = 'New') AS acquired,
        count(DISTINCT store_id) AS stores,
        count(order_id) AS lines
    FROM (SELECT selection_id FROM slicer_selections)
    LEFT JOIN (SELECT * FROM ${lines_by_selection} WHERE selected) USING (selection_id)
    GROUP BY selection_id
)
SELECT
    * EXCLUDE (lines),
    coalesce(revenue / nullif(orders, 0), 0) AS aov,
    coalesce(revenue / nullif(units, 0), 0) AS average_price,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    revenue / nullif(lines, 0) AS average_spend,
    coalesce(lines / nullif(orders, 0), 1) AS purchase_frequency
FROM totals
