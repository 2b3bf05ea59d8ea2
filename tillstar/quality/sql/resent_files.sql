-- Brute force: compare the whole content of the files.
WITH files AS (
    SELECT source_file, min(received_at) AS received_at, count(*) AS row_count, list(cells ORDER BY cells) AS content
    FROM (SELECT source_file, received_at, row(*COLUMNS(* EXCLUDE (source_file, received_at))) AS cells FROM sheet_rows)
    GROUP BY source_file
)
SELECT
    source_file,
    first(source_file) OVER (PARTITION BY content ORDER BY received_at, source_file) AS original_file,
    row_count
FROM files
QUALIFY source_file <> original_file
