-- Every row of the star as a CSV record, quoted only where it has to be.
WITH fields AS (
    SELECT 'FactSales' AS table_name, [*COLUMNS(*)] AS texts FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
    UNION ALL SELECT 'DimStore', [*COLUMNS(*)] FROM dim_store
    UNION ALL SELECT 'DimProduct', [*COLUMNS(*)] FROM dim_product
    UNION ALL SELECT 'DimDate', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
)
SELECT
    table_name,
    array_to_string(
        list_transform(
            texts, lambda text: if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', text)
        ),
        ','
    ) AS record
FROM fields
