-- The cards of the four pages side by side.
SELECT
    headline.revenue, headline.profit, units, headline.orders, retained, acquired, margin, product.aov, average_price,
    purchase_frequency, average_spend, stores, top_store
FROM ${kpi_summary} AS headline
POSITIONAL JOIN ${kpi_product} AS product
POSITIONAL JOIN ${kpi_customer}
POSITIONAL JOIN ${kpi_store}
