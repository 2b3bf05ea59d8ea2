-- The distinct products, sorted and numbered.
SELECT printf('PRD_%04d', row_number() OVER (ORDER BY product, category, product_size)) AS product_id, *
FROM (SELECT DISTINCT product, category, product_size FROM ${valid_rows})
