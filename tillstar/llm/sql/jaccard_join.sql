WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_id,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')))
               AS shingle
    FROM texts WHERE len(words) > 0
), sets AS (
    SELECT row_id, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_id) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (SELECT x.row_id AS a, y.row_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sets x ON x.row_id = a JOIN sets y ON y.row_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reached(origin, member) AS (
    SELECT row_id, row_id FROM sets UNION SELECT origin, b FROM reached JOIN links ON a = member
)
SELECT own.doc_id, own.size AS n_shingles, min(other.doc_id) AS component_id, count(*) AS group_size
FROM reached JOIN sets own ON own.row_id = origin JOIN sets other ON other.row_id = member
GROUP BY origin, own.doc_id, own.size
