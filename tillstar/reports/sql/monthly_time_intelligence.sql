-- Every city in every month, against earlier months.
WITH grid AS (
    SELECT
        city, first_day,
        coalesce(sum(revenue) FILTER (sold_in = first_day), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT *, unnest((SELECT list(first_day) FROM ${calendar_months})) AS first_day
        FROM (
            SELECT city, date_trunc('month', order_date) AS sold_in, sum(revenue) AS revenue
            FROM ${report_lines}
            GROUP BY ALL
        )
    )
    GROUP BY city, first_day
)
SELECT
    city, strftime(first_day, '%Y-%m') AS sales_month, revenue,
    lag(revenue, 1) OVER history AS previous_month,
    lag(revenue, 12) OVER history AS previous_year,
    (sum(revenue) OVER (PARTITION BY city, year(first_day) ORDER BY first_day))::DECIMAL(28, 2) AS year_to_date,
    revenue / nullif(previous_month, 0) AS month_ratio,
    revenue / nullif(previous_year, 0) AS year_ratio
FROM grid
WINDOW history AS (PARTITION BY city ORDER BY first_day)
