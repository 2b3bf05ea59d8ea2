-- Each row's quantity as a whole number and its money as cents rounded half to even.
WITH amounts AS (
    SELECT
        *, TRY_CAST(TRY_CAST(round_even(number * 100, 0) AS BIGINT)::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 2)) AS amount
    FROM ${cell_values}
)
SELECT
    source_file, source_row,
    max(TRY_CAST(number AS BIGINT))
        FILTER (column_name = 'quantity' AND number >= 0 AND number = floor(number)) AS quantity,
    max(amount) FILTER (column_name = 'unit_price') AS unit_price,
    max(amount) FILTER (column_name = 'discount') AS discount,
    max(amount) FILTER (column_name = 'revenue') AS revenue,
    max(amount) FILTER (column_name = 'cost') AS cost,
    max(amount) FILTER (column_name = 'profit') AS profit
FROM amounts
GROUP BY source_file, source_row
