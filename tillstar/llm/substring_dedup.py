"""Exact substring deduplication: remove every long byte string that also occurs in an earlier document.

An index of the whole corpus would not fit in one task, so it is partitioned to colocate equal substrings:

1. Each window of ``min_bytes`` gets an anchor (minimizer), the minimum hash of its shorter substrings.
   Consecutive windows with the same anchor form a passage. Equal windows have equal anchors.
2. Passages whose anchor occurs in no other text are dropped, and the rest are sharded by anchor.
3. Each shard builds a :class:`~tillstar.llm.run_index.RunLengthIndex` of each anchor's earlier
   passages, queries it with the later ones, and flags matches of at least ``min_bytes``.
4. Skewed anchors are salted across shards. Their unmatched windows are split into new passages and
   repartitioned using longer anchors, and finally the hash of the whole window.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    countDistinct,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.batches import (
    to_binary_array,
    to_list_array,
    changes,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    segment_sums,
    find_run_offsets,
)
from tillstar.llm.expressions import (
    complement_spans,
    let,
    merged,
    span,
    spans_or_empty,
    total_span_length,
)
from tillstar.llm.frames import (
    materialize_compacted,
    deduplicate_texts,
    document_id,
    get_shuffle_partitions,
    materialize,
    total_text_bytes,
    text_or_empty,
    join_findings,
)
from tillstar.llm.run_index import RunLengthIndex
from tillstar.llm.sharing import is_shared, with_shared_fingerprints

_WORD_BYTES = 8
# Anchor length as a fraction of the window length, for each pass.
_ANCHOR_LENGTH_RATIOS = (0.48, 0.8, 1.0)
_HASHED_AT_ONCE = 2**16
_MAX_PASSAGE_WINDOWS = 32
_PASSAGES_PER_SHARD = 30_000


class _Passages(NamedTuple):
    """Row indices, anchors, start offsets and lengths of the passages in a batch of texts."""

    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, skew_threshold: int = 2000
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matching uses the original input. Repeats within a document or between documents with the same id are
    kept. Anchors in more than ``skew_threshold`` documents are salted, which never changes the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal runs of removed bytes) and
    ``kept_bytes``, which is binary because a span may split a character; ``kept_text`` has U+FFFD
    there. Null text is treated as empty. Duplicate texts, identified by a 64-bit hash, are searched
    once. See :mod:`tillstar.llm` for other edge cases.
    """
    if min_bytes < _WORD_BYTES or skew_threshold < 2:
        raise ValueError(
            f"Matches are at least {_WORD_BYTES} bytes long, and a crowd is at least two documents."
        )
    candidates_df = materialize(_with_candidate_passages(docs, min_bytes))
    matches_df = _find_duplicate_spans(
        candidates_df.select("digest", "id", inline("passages")),
        min_bytes,
        skew_threshold,
    )
    spans_df = matches_df.groupBy("digest").agg(
        collect_list(span(col("start"), col("end"))).alias("spans")
    )
    findings_df = candidates_df.drop("passages").join(
        spans_df.withColumn("spans", merged(col("spans"))), "digest", "left"
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        n_bytes = octet_length(text_or_empty())
        is_duplicate = (document_id() > finding["id"]) & (n_bytes >= min_bytes)
        removed_spans = when(is_duplicate, array(span(lit(0), n_bytes))).otherwise(
            spans_or_empty(finding["spans"])
        )
        deduped_text = let(
            text_or_empty().cast("binary"),
            lambda data: _extract_byte_spans(
                data, complement_spans(removed_spans, n_bytes)
            ),
        )
        return {
            "n_bytes": n_bytes.cast("long"),
            "n_removed": total_span_length(removed_spans),
            "removed_spans": removed_spans,
            "kept_bytes": deduped_text.cast("binary"),
            "kept_text": make_valid_utf8(deduped_text),
        }

    return join_findings(docs, materialize_compacted(findings_df), build_output_columns)


def _extract_byte_spans(data: Column, spans: Column) -> Column:
    parts = transform(
        spans,
        lambda part: data.substr(part["start"] + 1, part["end"] - part["start"]).cast(
            "string"
        ),
    )
    return array_join(parts, "")


def _with_candidate_passages(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per distinct text, with the ``passages`` whose anchor also occurs in another text."""

    def compute_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        passages = _split_into_passages(*flatten_bytes(texts), min_bytes, 0)
        return passages.rows, passages.anchors

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            passages = _split_into_passages(data, offsets, min_bytes, 0)
            shared_mask = is_shared(passages.rows, passages.anchors, batch["marks"])
            rows, hashes, starts, lengths = (column[shared_mask] for column in passages)
            bodies = to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            fields = [
                hashes.view(np.int64),
                (starts - offsets[rows]).astype(np.int32),
                bodies,
            ]
            passage_lists = to_list_array(
                pa.StructArray.from_arrays(fields, ["anchor", "start", "body"]),
                np.searchsorted(rows, np.arange(len(offsets))),
            )
            yield batch.select(["digest", "id", "n_rows"]).append_column(
                "passages", passage_lists
            )

    schema = "digest long, id long, n_rows long, passages array<struct<anchor:long,start:int,body:binary>>"
    return with_shared_fingerprints(
        deduplicate_texts(docs), compute_anchors, total_text_bytes(docs)
    ).mapInArrow(extract_candidates, schema)


def _split_into_passages(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, completed_passes: int
) -> _Passages:
    """Split texts so that every window belongs to exactly one passage, which has that window's anchor."""
    anchor_bytes = max(
        int(
            min_bytes
            * _ANCHOR_LENGTH_RATIOS[
                min(completed_passes, len(_ANCHOR_LENGTH_RATIOS) - 1)
            ]
        ),
        _WORD_BYTES,
    )
    n_windows = max(len(data) - min_bytes + 1, 0)
    anchors = np.empty(n_windows, np.uint64)
    for chunk_start in range(0, n_windows, _HASHED_AT_ONCE):
        chunk = data[chunk_start : chunk_start + _HASHED_AT_ONCE + min_bytes - 1]
        anchors[chunk_start : chunk_start + _HASHED_AT_ONCE] = _window_anchors(
            chunk, min_bytes, anchor_bytes
        )
    is_start = changes(anchors)
    is_start[offsets[offsets < n_windows]] = True
    starts = np.flatnonzero(is_start)
    rows = offsets_to_row_indices(np.searchsorted(starts, offsets))
    ends = np.minimum(
        np.append(starts, n_windows)[1:], offsets[rows + 1] - min_bytes + 1
    )

    passages_per_run = -(-np.maximum(ends - starts, 0) // _MAX_PASSAGE_WINDOWS)
    starts = (
        np.repeat(starts, passages_per_run)
        + concat_ranges(0, passages_per_run) * _MAX_PASSAGE_WINDOWS
    )
    window_counts = np.minimum(
        np.repeat(ends, passages_per_run) - starts, _MAX_PASSAGE_WINDOWS
    )
    return _Passages(
        np.repeat(rows, passages_per_run),
        mix64(anchors[starts]),
        starts,
        window_counts + min_bytes - 1,
    )


def _window_anchors(data: np.ndarray, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash of its substrings of length ``anchor_bytes``."""
    word_hashes = mix64(np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1))
    hashes, length = word_hashes, _WORD_BYTES
    while step := min(_WORD_BYTES, anchor_bytes - length):
        length += step
        hashes = hashes[:-step] * np.uint64(31) + word_hashes[length - _WORD_BYTES :]
    n_covered = 1
    n_candidates = min_bytes - length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _find_duplicate_spans(
    passages: DataFrame, min_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return the ``digest``, ``start`` and ``end`` of passage spans that occur in an earlier document."""

    def search_shards(df: DataFrame, completed_passes: int) -> DataFrame:
        schema = "digest long, id long, start int, end int, anchor long, body binary"
        return df.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, min_bytes, completed_passes), schema
        )

    match_dfs = []
    while True:
        n_shards = max(
            get_shuffle_partitions(passages.sparkSession),
            passages.count() // _PASSAGES_PER_SHARD,
        )
        # Counting passages is cheaper, but only counting distinct documents guarantees progress on every pass.
        anchor_counts_df = passages.groupBy("anchor").agg(
            (countDistinct("id") if match_dfs else count("*")).alias("n_rows")
        )
        skewed_anchors_df = materialize_compacted(
            anchor_counts_df.filter(col("n_rows") > skew_threshold)
        )
        salt = pmod(
            xxhash64("id", lit(len(match_dfs))), ceil(col("n_rows") / skew_threshold)
        )
        # Spark broadcasts the skewed anchors if they are small enough, and otherwise splits the skewed partitions.
        sharded_df = passages.join(skewed_anchors_df, "anchor", "left").select(
            *passages.columns,
            salt.isNotNull().alias("split"),
            pmod(xxhash64("anchor", salt), lit(n_shards)).alias("shard"),
        )
        results_df = materialize(search_shards(sharded_df, len(match_dfs) + 1))
        match_dfs.append(
            results_df.filter("anchor IS NULL").select("digest", "start", "end")
        )
        if skewed_anchors_df.isEmpty():
            return reduce(DataFrame.union, match_dfs)
        passages = results_df.filter("anchor IS NOT NULL").drop("end")


def _search_shard(shard: pa.Table, min_bytes: int, completed_passes: int) -> pa.Table:
    """Return a shard's matched spans, plus the unmatched windows of salted anchors as passages for the next pass."""
    shard = shard.sort_by([("anchor", "ascending"), ("id", "ascending")])
    data, offsets = flatten_bytes(shard["body"].combine_chunks())
    matched = _matched_windows(
        data, offsets, shard["anchor"].to_numpy(), shard["id"].to_numpy(), min_bytes
    )
    is_salted = shard["split"].to_numpy()
    salted_windows = np.zeros(len(data), bool)
    salted_windows[
        concat_ranges(
            offsets[:-1][is_salted], np.diff(offsets)[is_salted] - min_bytes + 1
        )
    ] = True

    def mask_to_spans(window_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_starts, run_ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
        )
        return run_starts, run_ends - run_starts + min_bytes - 1

    def build_span_table(
        span_starts: np.ndarray, lengths: np.ndarray, **extra_cols: object
    ) -> pa.Table:
        rows = np.searchsorted(offsets, span_starts, side="right") - 1
        starts = shard["start"].to_numpy()[rows] + span_starts - offsets[rows]
        span_cols = {
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
        }
        return pa.table(
            {name: shard[name].take(rows) for name in ("digest", "id")}
            | span_cols
            | extra_cols
        )

    span_starts, lengths = mask_to_spans(salted_windows & ~matched)
    unmatched_positions = concat_ranges(span_starts, lengths)
    _, anchors, starts, lengths = _split_into_passages(
        data[unmatched_positions],
        lengths_to_offsets(lengths),
        min_bytes,
        completed_passes,
    )
    bodies = to_binary_array(
        data[concat_ranges(unmatched_positions[starts], lengths)],
        lengths_to_offsets(lengths),
    )
    next_passages = build_span_table(
        unmatched_positions[starts], lengths, anchor=anchors.view(np.int64), body=bodies
    )
    return pa.concat_tables(
        [next_passages, build_span_table(*mask_to_spans(matched))],
        promote_options="default",
    )


def _matched_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    ids: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return whether the window at each byte occurs in a passage with the same anchor and a smaller id.

    Each anchor's documents are paired up as in a bottom-up merge sort: at each level the left half is indexed
    and queried with the right half. Fully matched passages are then skipped, as they cannot yield new matches.
    """
    matched = np.zeros(len(data), bool)
    lengths = np.diff(offsets)
    anchor_offsets = find_run_offsets(anchors)
    doc_ordinals = np.cumsum(changes(anchors, ids))
    ranks = doc_ordinals - np.repeat(
        doc_ordinals[anchor_offsets[:-1]], np.diff(anchor_offsets)
    )
    is_active = np.ones(len(ids), bool)
    for level in range(int(ranks.max()).bit_length()):
        active_rows = np.flatnonzero(is_active)
        merge_ids = offsets_to_row_indices(
            find_run_offsets(anchors[active_rows], ranks[active_rows] >> level + 1)
        )
        is_right = (ranks[active_rows] >> level & 1).astype(bool)
        has_both_halves = (np.bincount(merge_ids, is_right) > 0) & (
            np.bincount(merge_ids, ~is_right) > 0
        )
        if not has_both_halves.any():
            continue
        block_ids = (np.cumsum(has_both_halves) - 1)[merge_ids]
        is_left = has_both_halves[merge_ids] & ~is_right
        is_right = has_both_halves[merge_ids] & is_right
        earlier = active_rows[is_left]
        later = active_rows[is_right]

        indexed_positions = concat_ranges(offsets[earlier], lengths[earlier])
        index = RunLengthIndex(
            data[indexed_positions],
            lengths_to_offsets(lengths[earlier]),
            block_ids[is_left],
        )
        query_positions = concat_ranges(offsets[later], lengths[later])
        query_offsets = lengths_to_offsets(lengths[later])
        matched[query_positions] |= (
            index.matching_statistics(
                data[query_positions], query_offsets, block_ids[is_right], min_bytes
            )
            >= min_bytes
        )
        is_active[later] = (
            segment_sums(matched[query_positions], query_offsets)
            <= lengths[later] - min_bytes
        )
    return matched
