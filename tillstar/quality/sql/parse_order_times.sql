-- Each row's time from a day fraction, a duration or clock text.
WITH cells AS (
    SELECT
        *,
        list_transform(
            string_split(regexp_extract(text, '\d+:\d\d(:\d\d)?'), ':'), lambda part: TRY_CAST(part AS INTEGER)
        ) AS clock,
        clock[2] * 60 + coalesce(clock[3], 0) AS past_the_hour,
        year(try_strptime(regexp_extract(text, '^\d{4}-\d\d?-\d\d?'), '%Y-%m-%d')) >= 1 AS real_date
    FROM ${cell_values}
    WHERE column_name = 'order_time'
), parsed AS (
    SELECT source_file, source_row, CASE
        WHEN time_kind = 'number' AND number BETWEEN 0 AND 1 THEN round_even(number * 86400, 0)
        WHEN time_kind = 'duration' THEN round_even(number, 0)
        WHEN time_kind IN ('text', 'time', 'datetime') THEN CASE
            WHEN regexp_full_match(text, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
                OR real_date
                AND regexp_full_match(text, '\d{4}-\d\d?-\d\d?[ T]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN clock[1] * 3600 + past_the_hour
            WHEN regexp_full_match(text, '(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AaPp][Mm]')
                THEN (clock[1] % 12 + if(text ILIKE '%pm', 12, 0)) * 3600 + past_the_hour
            WHEN real_date AND regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN 0
        END
    END AS elapsed
    FROM cells
), wrapped AS (
    SELECT *, ((elapsed % 86400 + 86400) % 86400)::BIGINT AS of_day FROM parsed
)
SELECT
    source_file, source_row,
    (TIME '00:00:00' + to_seconds(of_day))::VARCHAR AS order_time, of_day // 3600 AS order_hour
FROM wrapped
