-- The store names with most revenue under each selection.
WITH leaders AS (
    SELECT selection_id, store, sum(line.revenue)::DECIMAL(28, 2) AS revenue
    FROM ${lines_by_selection} AS line
    WHERE selected AND store IS NOT NULL
    GROUP BY selection_id, store
    QUALIFY sum(line.revenue) = max(sum(line.revenue)) OVER (PARTITION BY selection_id)
)
SELECT *, count(*) OVER tied AS tied_stores, (sum(revenue) OVER tied)::DECIMAL(28, 2) AS top_store_sales
FROM leaders
WINDOW tied AS (PARTITION BY selection_id)
