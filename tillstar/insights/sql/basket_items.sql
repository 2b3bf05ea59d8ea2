-- The distinct product names of each order.
SELECT DISTINCT order_id, product FROM fact_sales JOIN dim_product USING (product_id)
