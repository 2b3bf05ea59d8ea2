-- The distinct stores, sorted and numbered.
SELECT printf('STR_%03d', row_number() OVER (ORDER BY store, city)) AS store_id, store, city
FROM (SELECT DISTINCT store, city FROM ${valid_rows})
