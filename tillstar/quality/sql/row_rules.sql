-- The row rules in the order in which they are reported.
SELECT unnest(names) AS rule_name, generate_subscripts(names, 1) AS rule_order
FROM (
    SELECT [
        'order_date', 'order_time', 'quantity', 'order_id', 'unit_price', 'discount', 'revenue', 'cost', 'profit',
        'store', 'city', 'product', 'category', 'product_size', 'payment_method', 'customer_type'
    ] AS names
)
