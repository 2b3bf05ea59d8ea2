-- Spellings that share their lower-case form with another.
WITH spellings AS (
    SELECT column_name, text AS spelling, lower(text) AS folded, count(*) AS row_count
    FROM ${cell_values}
    WHERE text IS NOT NULL
        AND column_name IN ('store', 'city', 'product', 'category', 'product_size', 'payment_method', 'customer_type')
    GROUP BY column_name, text
)
SELECT *, first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
