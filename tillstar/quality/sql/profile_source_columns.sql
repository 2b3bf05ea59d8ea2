-- What each column of the feed holds.
SELECT
    column_name,
    count(source_row) AS row_count,
    count(source_row) FILTER (sent IS NULL) AS "nulls",
    count(sent) FILTER (text IS NULL) AS blanks,
    count(*) FILTER (text <> sent) AS padded,
    count(number) AS numeric_values,
    count(DISTINCT sent) AS distinct_values,
    max(length(sent)) AS max_length
FROM (SELECT rule_name AS column_name FROM ${row_rules} UNION ALL SELECT 'order_hour')
LEFT JOIN ${cell_values} USING (column_name)
GROUP BY column_name
