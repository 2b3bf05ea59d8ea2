-- New and returning revenue, whatever the customer slicer says, over the selected revenue.
WITH totals AS (
    SELECT
        selection_id,
        (sum(line.revenue) FILTER (selected))::DECIMAL(28, 2) AS revenue,
        (sum(line.revenue) FILTER (customer_type = 'New'))::DECIMAL(28, 2) AS new_revenue,
        (sum(line.revenue) FILTER (customer_type = 'Returning'))::DECIMAL(28, 2) AS returning_revenue
    FROM (SELECT selection_id FROM slicer_selections)
    LEFT JOIN ${lines_by_selection} AS line USING (selection_id)
    GROUP BY selection_id
)
SELECT
    *,
    CASE WHEN revenue <> 0 THEN new_revenue / revenue ELSE 0 END AS new_share,
    CASE WHEN revenue <> 0 THEN returning_revenue / revenue ELSE 0 END AS returning_share
FROM totals
