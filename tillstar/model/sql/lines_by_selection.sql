-- Each line under each selection that its date, store, city, category and payment pass.
SELECT
    selection_id, line.*,
    customer_types IS NULL OR coalesce(list_contains(customer_types, customer_type), false) AS selected
FROM ${star_join_lines} AS line
JOIN slicer_selections
    ON (date_from IS NULL OR order_date >= date_from)
    AND (date_to IS NULL OR order_date <= date_to)
    AND (stores IS NULL OR store IS NOT NULL AND list_contains(stores, store))
    AND (cities IS NULL OR city IS NOT NULL AND list_contains(cities, city))
    AND (categories IS NULL OR category IS NOT NULL AND list_contains(categories, category))
    AND (payment_methods IS NULL OR list_contains(payment_methods, payment_method))
