"""Benchmark contamination detection using a prefix-filtered set similarity join on word shingles.

Benchmark items are split into windows, and documents into spans of the same sizes. The benchmark is joined
rather than broadcast, so it can be any size; only a fixed-size bitset is broadcast to the executors.

1. Length filter: enough of a span's shingles must be in the bitset. This discards nearly all text.
2. Prefix filter: if up to s of a window's shingles may be missing, any matching span contains one of its
   s + 1 rarest. Only those are joined, and only to spans of the same size as the window.
3. Positional filter: the joined shingle's positions in the span and the window may differ by at most s.
4. Verification: containment is computed on the actual words of each remaining candidate pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    transform,
)

from tillstar.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    split_words,
    use_small_batches,
)
from tillstar.llm.expressions import (
    ascii_lower,
    let,
    merged,
    span,
    spans_or_empty,
    total_span_length,
    extract_words,
)
from tillstar.llm.frames import (
    DOCUMENT_KEY,
    coalesce_partitions,
    materialize_compacted,
    key_columns,
    row_count,
    salted_join,
    text_or_empty,
    join_findings,
)

# After lowercasing, a word is a run of ASCII digits, ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTE_MASK = np.array(
    [
        value > 0x7F or chr(value) in "0123456789abcdefghijklmnopqrstuvwxyz"
        for value in range(256)
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    filter_bits: int = 2**26,
) -> DataFrame:
    """Flag the word spans in each document that match a window of a ``benchmark`` item.

    A window is ``window_words`` consecutive words of an item's ``text``, or the whole item if it is shorter.
    ASCII case and punctuation are ignored. A document span of the same length matches if each side contains
    at least the ``containment`` fraction of the other's shingles, shifted by no more positions than the
    number of shingles allowed to be missing. At 1.0 this requires the same words in the same order.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged ranges of word indices), ``item_ids`` (distinct and
    sorted) and ``contaminated``. Null text has no words, and an item without words matches nothing.
    An item with a null ``item_id`` still matches but is omitted from ``item_ids``. For other edge cases see
    :mod:`tillstar.llm`.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    threshold = Fraction(containment).limit_denominator(10**6)
    item_windows_df = materialize_compacted(
        _build_benchmark_windows(benchmark, window_words)
    )
    windows_df = coalesce_partitions(
        item_windows_df.select("window", "size").distinct()
    )
    scanned_df = materialize_compacted(
        _prefilter_documents(
            docs, item_windows_df, shingle_words, threshold, filter_bits
        ).dropDuplicates(DOCUMENT_KEY)
    )

    spans_df = scanned_df.select(*DOCUMENT_KEY, inline("spans"))
    phrases_df = materialize_compacted(
        spans_df.groupBy("phrase", "size").agg(row_count())
    )
    matches_df = (
        _match_phrases_to_windows(phrases_df, windows_df, shingle_words, threshold)
        .join(item_windows_df, "window")
        .select("phrase", "item_id")
    )
    hits_df = coalesce_partitions(
        salted_join(
            spans_df,
            materialize_compacted(coalesce_partitions(matches_df).distinct()),
            ["phrase"],
            phrases_df,
            [*DOCUMENT_KEY, "start"],
        )
    )
    hits_df = hits_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(span(col("start"), col("start") + col("size"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    findings_df = scanned_df.drop("spans").join(
        hits_df.withColumn("spans", merged(col("spans"))), DOCUMENT_KEY, "left"
    )

    def build_result_columns(finding: Column) -> dict[str, Column]:
        return {
            "n_words": finding["n_words"],
            "n_hit": total_span_length(spans_or_empty(finding["spans"])),
            "hit_spans": spans_or_empty(finding["spans"]),
            "item_ids": coalesce(finding["item_ids"], array()),
            "contaminated": finding["spans"].isNotNull(),
        }

    return join_findings(docs, findings_df, build_result_columns)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct rows of ``item_id``, ``window`` (space-separated words) and ``size``."""
    items_df = benchmark.select(
        "item_id",
        extract_words(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words"),
    )
    size = least(F.size("words"), lit(window_words))
    windows = explode(_word_ngrams(col("words"), window_words))
    return (
        items_df.filter(size > 0)
        .select("item_id", windows.alias("window"), size.alias("size"))
        .distinct()
    )


def _word_ngrams(words: Column, length: int) -> Column:
    """Return space-separated n-grams of ``length`` words. A shorter input yields one n-gram of all its words."""
    starts = sequence(lit(1), greatest(F.size(words) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _prefilter_documents(
    docs: DataFrame,
    item_windows_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    filter_bits: int,
) -> DataFrame:
    """Return each document's ``n_words`` and the candidate ``spans`` that pass the length filter."""
    use_small_batches(docs.sparkSession)
    window_sizes = sorted(
        row["size"]
        for row in coalesce_partitions(
            item_windows_df.select("size").distinct()
        ).collect()
    )
    get_bitset = cache_per_worker(
        docs.sparkSession,
        np.asarray,
        _build_shingle_filter(item_windows_df, shingle_words, filter_bits),
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"], in_word=_WORD_BYTE_MASK)
            spans = _find_candidate_spans(
                words, get_bitset(), window_sizes, shingle_words, threshold
            )
            result_columns = {"n_words": np.diff(words.offsets), "spans": spans}
            yield pa.record_batch(
                {key: batch[key] for key in DOCUMENT_KEY} | result_columns
            )

    schema = "id long, digest long, n_words long, spans array<struct<start:int,size:int,phrase:binary>>"
    scanned_df = docs.select(
        *key_columns(), text_or_empty().cast("binary").alias("text")
    ).mapInArrow(scan_batches, schema)
    return scanned_df.withColumn(
        "spans", col("spans").cast("array<struct<start:int,size:int,phrase:string>>")
    )


def _build_shingle_filter(
    item_windows_df: DataFrame, shingle_words: int, filter_bits: int
) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark shingles, stored as a bitset of 64-bit cells."""
    n_cells = -(-filter_bits // 64)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_lengths = np.minimum(batch["size"].to_numpy(), shingle_words)
            for length in np.unique(shingle_lengths):
                words = split_words(
                    batch["window"].filter(shingle_lengths == length),
                    in_word=_WORD_BYTE_MASK,
                )
                cell_indices, bit_masks = _bit_index_and_mask(
                    words.shingles(length)[0], n_cells
                )
                yield pa.record_batch(
                    {"cell": cell_indices, "bit": bit_masks.view(np.int64)}
                )

    bits_df = item_windows_df.select("window", "size").mapInArrow(
        compute_bit_masks, "cell long, bit long"
    )
    nonzero_cells = coalesce_partitions(
        bits_df.groupBy("cell").agg(bit_or("bit").alias("bits"))
    ).toArrow()
    bitset = np.zeros(n_cells, np.uint64)
    bitset[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return bitset


def _bit_index_and_mask(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> 6) % n_cells).view(np.int64), np.uint64(1) << (hashes & 63)


def _find_candidate_spans(
    words: Words,
    bitset: np.ndarray,
    window_sizes: list[int],
    shingle_words: int,
    threshold: Fraction,
) -> pa.Array:
    """Return each text's spans of the given sizes with at least ``threshold`` of their shingles in ``bitset``."""
    lengths = np.diff(words.offsets)
    candidates = [np.zeros((3, 0), np.int64)]
    hits_by_length = {}
    for length in {min(size, shingle_words) for size in window_sizes}:
        hashes, offsets = words.shingles(length)
        cell_indices, bit_masks = _bit_index_and_mask(hashes, len(bitset))
        hits_by_length[length] = (
            lengths_to_offsets(bitset[cell_indices] & bit_masks != 0),
            offsets,
        )
    for size in window_sizes:
        cumulative_hits, offsets = hits_by_length[min(size, shingle_words)]
        n_shingles = max(size - shingle_words + 1, 1)
        flat_starts = np.flatnonzero(
            cumulative_hits[n_shingles:] - cumulative_hits[:-n_shingles]
            >= ceil(threshold * n_shingles)
        )
        rows = np.searchsorted(offsets, flat_starts, side="right") - 1
        starts = flat_starts - offsets[rows]
        candidates.append(
            np.stack((rows, starts, np.full(len(rows), size)))[
                :, starts + size <= lengths[rows]
            ]
        )

    spans = np.concatenate(candidates, axis=1)
    rows, starts, span_sizes = spans[:, np.argsort(spans[0], kind="stable")]
    span_words = words.vocabulary.take(
        words.codes[concat_ranges(words.offsets[rows] + starts, span_sizes)]
    )
    phrases = pc.binary_join(
        to_list_array(span_words, lengths_to_offsets(span_sizes)), b" "
    )
    fields = [starts.astype(np.int32), span_sizes.astype(np.int32), phrases]
    span_offsets = np.searchsorted(rows, np.arange(len(words.offsets)))
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "size", "phrase"]), span_offsets
    )


def _match_phrases_to_windows(
    phrases_df: DataFrame,
    windows_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the (``phrase``, ``window``) pairs that meet the containment threshold."""
    n_shingles = greatest(col("size") - shingle_words + 1, lit(1)).cast("long")
    max_missing = floor(
        n_shingles
        * (threshold.denominator - threshold.numerator)
        / threshold.denominator
    )

    def extract_shingles(column_name: str) -> Column:
        return let(
            split(column_name, " "), lambda words: _word_ngrams(words, shingle_words)
        )

    def count_missing(expected: Column, actual: Column) -> Column:
        def is_missing(shingle: Column, pos: Column) -> Column:
            return ~array_contains(
                F.filter(
                    actual, lambda _, other_pos: F.abs(other_pos - pos) <= max_missing
                ),
                shingle,
            )

        return F.size(F.filter(expected, is_missing))

    probes_df = phrases_df.select(
        "phrase",
        "size",
        posexplode(extract_shingles("phrase")).alias("found_at", "shingle"),
    )
    frequencies_df = materialize_compacted(
        probes_df.groupBy("size", "shingle").agg(row_count())
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("n_rows"), "shingle", "at"
    )
    prefixes_df = (
        windows_df.select(
            "window",
            "size",
            posexplode(extract_shingles("window")).alias("at", "shingle"),
        )
        .join(frequencies_df, ["size", "shingle"], "left")
        .withColumn("rarity", row_number().over(rarest_first))
        .filter(col("rarity") <= max_missing + 1)
    )
    pairs_df = coalesce_partitions(
        salted_join(
            probes_df,
            coalesce_partitions(prefixes_df),
            ["size", "shingle"],
            frequencies_df,
            ["phrase"],
        )
    )
    pairs_df = (
        pairs_df.filter(F.abs(col("found_at") - col("at")) <= max_missing)
        .select("phrase", "window", "size")
        .distinct()
    )
    pairs_df = pairs_df.withColumns(
        {"ours": extract_shingles("phrase"), "theirs": extract_shingles("window")}
    )
    phrase_shingles = col("ours")
    window_shingles = col("theirs")
    return pairs_df.filter(
        greatest(
            count_missing(phrase_shingles, window_shingles),
            count_missing(window_shingles, phrase_shingles),
        )
        <= max_missing
    ).select("phrase", "window")
