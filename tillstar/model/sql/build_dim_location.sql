-- Each city with stores, and how the map places it.
SELECT
    used.city, province, region,
    CASE
        WHEN placed.city IS NOT NULL THEN 'mapped'
        WHEN used.city IN (SELECT city FROM city_regions) THEN 'conflict'
        ELSE 'unmapped'
    END AS status,
    stores
FROM (SELECT city, count(*) AS stores FROM dim_store GROUP BY city) AS used
LEFT JOIN ${placed_cities} AS placed ON placed.city = used.city
