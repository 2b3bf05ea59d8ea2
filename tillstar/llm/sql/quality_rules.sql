WITH rows AS (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT row_id, (doc_id, md5(text)) AS document, source, line,
           trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]', '0', 'g'), ' ') AS form
    FROM rows, unnest(string_split(text, chr(10))) AS split(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged_lines AS (
    SELECT row_id, line,
           count(DISTINCT document) OVER (PARTITION BY source, form)
               > greatest(5, least(20, 0.001 * count(DISTINCT document) OVER (PARTITION BY source))) AS goes
    FROM lines
), by_line AS (
    SELECT row_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (goes) AS n_removed_lines,
           sum(CASE WHEN goes THEN 0 ELSE length(line) END) / sum(length(line)) AS kept_share
    FROM judged_lines GROUP BY row_id
), repeats AS (
    SELECT row_id, start FROM (
        SELECT row_id, unnest(range(1, len(words) - 1)) AS start,
               unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
        FROM rows
    )
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), by_word AS (
    SELECT row_id, count(DISTINCT start + step) AS n_repeat_words FROM repeats, range(3) AS steps(step) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed,
       NOT base_failed AND coalesce(kept_share, 0) >= 0.5 AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(kept_share, 0) AS kept_share
FROM rows LEFT JOIN by_line USING (row_id) LEFT JOIN by_word USING (row_id)
