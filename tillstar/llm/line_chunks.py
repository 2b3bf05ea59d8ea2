"""Deduplication of line blocks using content-defined chunking, plus minimal blocks that span chunk boundaries."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    octet_length,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstar.llm.expressions import (
    let,
    slice_lines,
    split_lines,
    merged,
    span,
    spans_or_empty,
    total_span_length,
    remove_line_spans,
)
from tillstar.llm.frames import (
    DOCUMENT_KEY,
    coalesce_partitions,
    materialize_compacted,
    key_columns,
    row_count,
    salted_join,
    materialize,
    join_findings,
)


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2, min_bytes: int = 50
) -> DataFrame:
    """Remove each block of at least ``min_lines`` lines that appears in full earlier in the corpus.

    Texts are split by :func:`chunk_spans`. A short passage, or the edge of a long one, may not contain a
    full chunk, so :func:`minimal_line_blocks` are compared too. Candidate duplicates are found by hash and
    then compared byte for byte. Blocks under ``min_bytes`` are kept because they repeat by chance.
    "Earlier" means in a smaller ``doc_id``, or earlier in the same text with no overlap. Ties between
    different texts with the same ID are broken by text hash.

    Adds ``kept_text``, ``removed_lines`` (spans of line numbers), ``n_removed_lines`` and
    ``n_removed_chunks``. The last counts only chunks that equal an earlier chunk, so it can be 0 even when
    lines are removed. Null, empty and single-line texts are unchanged. Duplicate rows are not matched
    against each other. See :mod:`tillstar.llm` for other edge cases.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError(
            "A chunk has two lines or more, and the rolling hash covers 1 to 64."
        )
    blocks = materialize(_hashed_blocks(docs, min_lines, window, min_bytes))
    duplicate_hashes = materialize_compacted(
        blocks.groupBy("hash").agg(row_count()).filter("n_rows > 1")
    )
    salt_cols = [*DOCUMENT_KEY, "lines"]
    candidates = materialize(
        _with_block_text(
            docs,
            salted_join(
                blocks,
                duplicate_hashes.select("hash"),
                ["hash"],
                duplicate_hashes,
                salt_cols,
            ),
        )
    )

    join_keys = ["hash", "is_chunk", "body"]
    end_position = struct(*DOCUMENT_KEY, col("lines.end").alias("line"))
    first_occurrences = materialize(
        candidates.groupBy(*join_keys).agg(
            F.min(end_position).alias("first_end"), row_count()
        )
    )
    is_duplicate = struct(*DOCUMENT_KEY, col("lines.start").alias("line")) >= col(
        "first_end"
    )
    duplicates = coalesce_partitions(
        salted_join(
            candidates, first_occurrences, join_keys, first_occurrences, salt_cols
        ).filter(is_duplicate)
    )
    chunk_starts = collect_set(when(col("is_chunk"), col("lines.start")))
    findings = materialize_compacted(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            collect_set("lines").alias("spans"), size(chunk_starts).alias("chunks")
        )
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        removed_spans = merged(spans_or_empty(finding["spans"]))
        return {
            "kept_text": let(
                removed_spans, lambda spans: remove_line_spans(col("text"), spans)
            ),
            "removed_lines": removed_spans,
            "n_removed_lines": total_span_length(removed_spans),
            "n_removed_chunks": coalesce(finding["chunks"], lit(0)).cast("long"),
        }

    return join_findings(docs, findings, build_output_columns)


def chunk_spans(lines: Column, min_lines: int = 2, window: int = 2) -> Column:
    """Split lines into chunks of at least ``min_lines`` lines, averaging about twice that.

    A chunk ends on a line where the rolling hash of the last ``window`` lines is the minimum within
    ``min_lines - 1`` lines on either side. Boundaries depend only on nearby lines, so a block is split the
    same way wherever it appears, and an edit shifts only the adjacent boundaries.
    """
    radius, n_lines = min_lines - 1, size(lines)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def boundary_if_local_min(_: Column, index: Column) -> Column:
            neighbourhood = F.slice(rolling_hashes, index - radius + 1, 2 * radius + 1)
            is_local_min = let(
                neighbourhood,
                lambda hashes: array_position(hashes, array_min(hashes)) == min_lines,
            )
            return when(
                (index >= radius) & (index + min_lines < n_lines),
                when(is_local_min, index + 1),
            )

        return array_compact(transform(rolling_hashes, boundary_if_local_min))

    rolling_hashes = let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window),
    )
    return let(
        let(rolling_hashes, find_boundaries),
        lambda boundaries: zip_with(
            array_prepend(boundaries, 0), array_append(boundaries, n_lines), span
        ),
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` values ending at each index."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = coalesce(get(hashes, index - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(current_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(index, lag)),
            range(1, window),
            current_hash,
        )

    return transform(hashes, hash_window)


def minimal_line_blocks(
    lines: Column, min_lines: int = 2, min_bytes: int = 50
) -> Column:
    """Return the shortest span starting at each line, and the shortest ending there, that meets both size minimums.

    With the default ``min_lines`` and ``min_bytes``, most are pairs of adjacent lines. Each span depends only
    on its own lines, so a passage that meets the minimums is fully covered by the spans inside it, regardless
    of the surrounding text.
    """
    n_lines = size(lines)

    def build_spans(ends: Column, reverse_ends: Column) -> Column:
        forward_spans = transform(ends, lambda end, index: span(index, end))
        backward_spans = transform(
            reverse_ends, lambda end, index: span(n_lines - end, n_lines - index)
        )
        return concat(
            F.filter(forward_spans, lambda line_span: line_span["end"].isNotNull()),
            F.filter(
                backward_spans,
                lambda line_span: get(ends, line_span["start"]) != line_span["end"],
            ),
        )

    def scan_both_directions(line_sizes: Column) -> Column:
        forward_ends, reverse_ends = (
            _block_ends(sizes, min_lines, min_bytes)
            for sizes in (line_sizes, reverse(line_sizes))
        )
        return let(forward_ends, lambda ends: build_spans(ends, reverse_ends))

    return let(transform(lines, lambda line: octet_length(line)), scan_both_directions)


def _block_ends(line_sizes: Column, min_lines: int, min_bytes: int) -> Column:
    """Return the end index of the minimal block starting at each line, or null if too little text remains."""

    def extend_block(block: Column, line_size: Column) -> Column:
        extended = struct(
            (block["end"] + 1).alias("end"),
            (block["bytes"] + 1 + line_size).alias("bytes"),
        )
        return when(block["bytes"] < min_bytes, extended).otherwise(block)

    def end_if_large_enough(block: Column) -> Column:
        return when(block["bytes"] >= min_bytes, block["end"])

    def find_block_end(line_size: Column, start: Column) -> Column:
        n_bytes = sum(
            (1 + get(line_sizes, start + offset) for offset in range(1, min_lines)),
            line_size,
        )
        initial_block = struct((start + min_lines).alias("end"), n_bytes.alias("bytes"))
        # Each extra line adds at least one byte (its line break), so min_bytes lines of lookahead are enough.
        lookahead_sizes = F.slice(line_sizes, start + min_lines + 1, min_bytes)
        return coalesce(
            end_if_large_enough(initial_block),
            aggregate(
                lookahead_sizes, initial_block, extend_block, end_if_large_enough
            ),
        )

    return transform(line_sizes, find_block_end)


def _block_text(lines: Column, line_span: Column) -> Column:
    return array_join(slice_lines(lines, line_span), "\n")


def _hashed_blocks(
    docs: DataFrame, min_lines: int, window: int, min_bytes: int
) -> DataFrame:
    """Return one row per minimal block and per large enough chunk: document key, ``lines``, ``is_chunk`` and ``hash``."""

    def extract_blocks(lines: Column) -> Column:
        def build_block_structs(spans: Column, is_chunk: bool) -> Column:
            is_chunk_col = lit(is_chunk).alias("is_chunk")
            return transform(
                spans,
                lambda line_span: struct(
                    line_span.alias("lines"),
                    is_chunk_col,
                    _block_text(lines, line_span).alias("body"),
                ),
            )

        chunks = chunk_spans(lines, min_lines, window)
        minimal_blocks = minimal_line_blocks(lines, min_lines, min_bytes)
        return concat(
            build_block_structs(chunks, True),
            build_block_structs(minimal_blocks, False),
        )

    blocks = docs.select(*key_columns(), "text").select(
        *DOCUMENT_KEY, inline(let(split_lines(col("text")), extract_blocks))
    )
    meets_min_size = (col("lines.end") - col("lines.start") >= min_lines) & (
        octet_length("body") >= min_bytes
    )
    return (
        blocks.filter(meets_min_size)
        .withColumn("hash", xxhash64("is_chunk", "body"))
        .drop("body")
    )


def _with_block_text(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Re-extract each block's ``body`` from its text. Blocks overlap, so storing all bodies would triple the corpus size."""
    block_set = collect_set(struct("lines", "is_chunk", "hash")).alias("blocks")
    blocks_by_doc = materialize_compacted(
        coalesce_partitions(blocks).groupBy(*DOCUMENT_KEY).agg(block_set)
    )
    docs_with_blocks = join_findings(
        docs.select("doc_id", "text"),
        blocks_by_doc,
        lambda finding: {"wanted": finding},
    )

    def add_bodies(lines: Column) -> Column:
        return transform(
            "blocks",
            lambda block: block.withField("body", _block_text(lines, block["lines"])),
        )

    return docs_with_blocks.select("wanted.*", "text").select(
        *DOCUMENT_KEY, inline(let(split_lines(col("text")), add_bodies))
    )
