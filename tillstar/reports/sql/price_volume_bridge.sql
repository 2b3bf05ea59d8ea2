-- The latest year against the one before, with continuing products valued at their earlier prices.
WITH aged AS (
    SELECT *, max(year(order_date)) OVER () - year(order_date) AS age FROM ${report_lines}
), products AS (
    SELECT
        category,
        sum(if(age = 1, revenue, 0)) AS earned_before, sum(if(age = 0, revenue, 0)) AS earned_now,
        sum(if(age = 1, quantity, 0)) AS sold_before, sum(if(age = 0, quantity, 0)) AS sold_now,
        sold_before > 0 AND sold_now > 0 AS continuing
    FROM aged
    WHERE age <= 1
    GROUP BY category, product_id
)
SELECT
    category,
    sum(if(continuing, earned_before, 0))::DECIMAL(28, 2) AS prior_revenue,
    sum(if(continuing, earned_now, 0))::DECIMAL(28, 2) AS current_revenue,
    sum(if(continuing, sold_now * (earned_before / sold_before), 0)) AS at_prior_prices,
    sum(if(continuing, 0, earned_before))::DECIMAL(28, 2) AS other_prior,
    sum(if(continuing, 0, earned_now))::DECIMAL(28, 2) AS other_current,
    at_prior_prices / nullif(prior_revenue, 0) AS volume_index,
    current_revenue / nullif(at_prior_prices, 0) AS price_index
FROM products
GROUP BY category
