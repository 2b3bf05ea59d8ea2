-- Each row's date from a day serial or from the first layout that gives a real date.
WITH parsed AS (
    SELECT source_file, source_row, CASE
        WHEN date_kind = 'number' THEN CASE WHEN abs(number) < 1e7 THEN DATE '1899-12-30' + floor(number)::INTEGER END
        WHEN date_kind IN ('text', 'datetime') THEN CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                THEN try_strptime(regexp_extract(text, '^[\d-]+'), '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                THEN coalesce(try_strptime(text, '%m/%d/%Y'), try_strptime(text, '%d/%m/%Y'))
            WHEN regexp_full_match(text, '[A-Za-z]+ \d\d?, \d{4}')
                THEN coalesce(try_strptime(text, '%b %d, %Y'), try_strptime(text, '%B %d, %Y'))
            WHEN regexp_full_match(text, '\d\d? [A-Za-z]{3} \d{4}') THEN try_strptime(text, '%d %b %Y')
            WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
        END::DATE
    END AS day
    FROM ${cell_values}
    WHERE column_name = 'order_date'
)
SELECT
    source_file, source_row,
    CASE WHEN day BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' THEN day END AS order_date,
    order_date::VARCHAR AS iso_date
FROM parsed
