-- The fact with the attributes of all its dimensions.
SELECT
    fact_sales.*, store, city, province, region, product, category, product_size,
    cal_year, cal_quarter, month_name, day_of_month, day_name, isodow(order_date) >= 6 AS is_weekend
FROM fact_sales
LEFT JOIN dim_store USING (store_id)
LEFT JOIN ${placed_cities} USING (city)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_date USING (order_date)
