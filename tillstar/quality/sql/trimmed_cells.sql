-- The feed with outer white space removed from every cell, and null for a blank one.
SELECT
    source_file, source_row, received_at, date_kind, time_kind,
    nullif(
        regexp_replace(
            COLUMNS(* EXCLUDE (source_file, source_row, received_at, date_kind, time_kind)),
            '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'
        ),
        ''
    )
FROM ${raw_cells}
