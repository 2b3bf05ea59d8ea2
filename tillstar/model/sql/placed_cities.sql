-- The cities whose rows in the map all agree.
SELECT * FROM (SELECT DISTINCT city, province, region FROM city_regions) QUALIFY count(*) OVER (PARTITION BY city) = 1
