-- Weekday and weekend sales of every store city: as published, then with the feed up to April 2021, then with all.
WITH feed AS (SELECT *, if(received_at < '2021-04-01', 1, 2) AS since FROM ${valid_rows}),
stages AS (SELECT range AS stage FROM range(3)),
stores AS (
    SELECT city, min(since) AS since
    FROM (SELECT store, city, 0 AS since FROM dim_store UNION ALL SELECT store, city, since FROM feed)
    GROUP BY store, city
), cities AS (
    SELECT stage, city, unnest([false, true]) AS is_weekend, count(*) AS stores
    FROM stages JOIN stores ON since <= stage GROUP BY stage, city
), stored AS (
    SELECT stage, city, isodow(order_date) >= 6 AS is_weekend, order_date, revenue
    FROM stages JOIN (
        SELECT order_id, order_date, revenue, city, 0 AS since FROM fact_sales LEFT JOIN dim_store USING (store_id)
        UNION ALL BY NAME SELECT order_id, order_date, revenue, city, since, received_at, source_file FROM feed
    ) ON since <= stage
    QUALIFY rank() OVER (PARTITION BY stage, order_id ORDER BY since DESC, received_at DESC, source_file DESC) = 1
)
SELECT
    stage, city, is_weekend, province, region,
    CASE WHEN placed THEN 'mapped' WHEN city IN (SELECT city FROM city_regions) THEN 'conflict' ELSE 'unmapped' END
        AS status,
    stores, count(order_date) AS lines, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_date) AS selling_days
FROM cities
LEFT JOIN (SELECT *, true AS placed FROM ${placed_cities}) USING (city)
LEFT JOIN stored USING (stage, city, is_weekend)
GROUP BY stage, city, is_weekend, province, region, placed, stores
