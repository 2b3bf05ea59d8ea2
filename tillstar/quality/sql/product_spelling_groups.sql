-- Brute force: compare every two spellings, then follow the links as far as they go.
WITH RECURSIVE spellings AS (
    SELECT product AS spelling, lower(product) AS folded, count(*) AS row_count
    FROM ${trimmed_cells}
    WHERE product IS NOT NULL
    GROUP BY product
), shortened AS (
    SELECT *, list_transform(range(length(folded)), lambda i: folded[:i] || folded[i + 2:]) AS deletions FROM spellings
), links AS (
    SELECT a.spelling, b.spelling AS linked
    FROM shortened AS a
    JOIN shortened AS b ON length(b.folded) BETWEEN length(a.folded) - 1 AND length(a.folded) + 1
    WHERE list_contains(a.deletions, b.folded)
        OR list_contains(b.deletions, a.folded)
        OR list_contains(list_transform(a.deletions, lambda rest, i: rest = b.deletions[i]), true)
), reached AS (
    SELECT spelling, spelling AS member FROM spellings
    UNION
    SELECT reached.spelling, links.linked FROM reached JOIN links ON links.spelling = reached.member
)
SELECT
    own.spelling, own.row_count,
    first(other.spelling ORDER BY other.row_count DESC, other.spelling) AS canonical,
    count(*) AS group_size
FROM spellings AS own
JOIN reached USING (spelling)
JOIN spellings AS other ON other.spelling = reached.member
GROUP BY own.spelling, own.row_count
