-- One row per cell of the feed: its text as sent, trimmed, and as a number if it is one.
WITH sent AS (
    SELECT * FROM ${raw_cells} UNPIVOT INCLUDE NULLS (
        sent FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row, received_at, date_kind, time_kind)))
    )
), trimmed AS (
    SELECT
        *, nullif(regexp_replace(sent, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '') AS text
    FROM sent
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE)
    END AS number
FROM trimmed
