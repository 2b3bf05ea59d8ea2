-- Sales at each level of the calendar.
WITH dated AS (
    SELECT
        *, year(order_date) AS cal_year, quarter(order_date) AS cal_quarter, month(order_date) AS cal_month,
        day(order_date) AS day_of_month
    FROM fact_sales
)
SELECT
    ['day', 'month', 'quarter', 'year', 'total'][
        bit_count(grouping(cal_year, cal_quarter, cal_month, day_of_month)) + 1
    ] AS level,
    cal_year, cal_quarter, cal_month, day_of_month,
    sum(dated.revenue)::DECIMAL(28, 2) AS revenue, sum(dated.profit)::DECIMAL(28, 2) AS profit,
    sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders, sum(dated.revenue) / orders AS aov,
    coalesce(sum(dated.profit) / nullif(sum(dated.revenue), 0), 0) AS margin
FROM dated
GROUP BY ROLLUP (cal_year, cal_quarter, cal_month, day_of_month)
HAVING count(*) > 0
