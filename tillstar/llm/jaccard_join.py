"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts into one shingle set. Shingles unique to a text are counted but not stored.
2. Compute signatures for each set with enough shared shingles (see :mod:`tillstar.llm.prefix_signatures`).
3. Verify the sets in each signature bucket against the bucket's most central set. This links a large
   cluster of near duplicates with one comparison per member.
4. Verify the remaining pairs that share a signature but are still in different groups.

Candidate pairs must pass a bitmap filter (Sandes, Teodoro and Melo, 2020) before their shingles are fetched.
The only other pairs that skip verification are those already in the same group, so there are no false negatives.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    nullif,
    shiftright,
    size,
    struct,
    when,
)

from tillstar.llm.batches import (
    to_list_array,
    changes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    segment_sums,
    split_words,
)
from tillstar.llm.frames import (
    NULL_ID_SENTINEL,
    coalesce_partitions,
    materialize_compacted,
    deduplicate_texts,
    document_id,
    row_count,
    salted_join,
    materialize,
    total_text_bytes,
    join_findings,
)
from tillstar.llm.prefix_signatures import min_overlap, compute_signatures
from tillstar.llm.sharing import is_shared, with_shared_fingerprints
from tillstar.operators.components import connected_components

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = (16, 1024),
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased.
    A shorter document becomes a single shingle. Texts and shingles are compared by 64-bit hashes.
    Shingles whose document frequency exceeds the first of the ``class_limits`` are indexed in pairs, those
    above the second in triples, and so on. This affects performance but never the result.

    Adds ``n_shingles``, ``component_id`` (the group's minimum ``doc_id``), ``group_size`` (its row count)
    and ``is_representative``, which is true for one document per group: the one with that id, with ties
    broken by text hash. A null or blank text has no shingles and forms a singleton group. See
    :mod:`tillstar.llm` for other edge cases.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = materialize(
        _build_shingle_sets(docs, shingle_words, exact_threshold)
    )
    candidate_sets = shingle_sets.filter("n_shared > 0")
    groups = _find_linked_groups(
        materialize_compacted(
            _explode_signatures(candidate_sets, exact_threshold, sorted(class_limits))
        ),
        candidate_sets,
        exact_threshold,
    )

    sort_key = struct("id", "digest")
    members = groups.join(candidate_sets.select("digest", "id", "n_rows"), "digest")
    group_stats = members.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.sum("n_rows").alias("total"), row_count()
    )
    group_stats = materialize_compacted(group_stats)
    grouped = coalesce_partitions(
        salted_join(
            groups, group_stats.drop("n_rows"), ["group"], group_stats, ["digest"]
        )
    )
    group_columns = (
        coalesce("first", sort_key).alias("first"),
        coalesce("total", "n_rows").alias("total"),
    )
    findings = shingle_sets.join(grouped, "digest", "left").select(
        "digest", "n_rows", "size", *group_columns
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        is_empty = finding["size"] == 0
        representative = finding["first"]
        return {
            "n_shingles": finding["size"],
            "component_id": nullif(
                when(is_empty, document_id()).otherwise(representative["id"]),
                lit(NULL_ID_SENTINEL),
            ),
            "group_size": when(is_empty, 1).otherwise(finding["total"]),
            "is_representative": is_empty
            | (representative["id"] == document_id())
            & (representative["digest"] == finding["digest"]),
        }

    return join_findings(docs, materialize_compacted(findings), build_output_columns)


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each distinct text's set ``size`` and ``n_shared`` shared ``tokens`` (empty if too few to match)."""

    def hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = split_words(texts).shingles(shingle_words)
        return offsets_to_row_indices(offsets), hashes

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = split_words(batch["text"]).shingles(shingle_words)
            rows, hashes = _distinct_within_rows(hashes, offsets)
            shared_mask = is_shared(rows, hashes, batch["marks"])
            sizes, n_shared = (
                np.bincount(indices, minlength=len(batch))
                for indices in (rows, rows[shared_mask])
            )
            n_shared[n_shared < min_overlap(sizes, threshold)] = 0
            tokens = to_list_array(
                hashes[shared_mask & (n_shared > 0)[rows]].view(np.int64),
                lengths_to_offsets(n_shared),
            )
            base_columns = {name: batch[name] for name in ("digest", "id", "n_rows")}
            yield pa.record_batch(
                base_columns | {"size": sizes, "n_shared": n_shared, "tokens": tokens}
            )

    schema = "digest long, id long, n_rows long, size long, n_shared long, tokens array<long>"
    return with_shared_fingerprints(
        deduplicate_texts(docs), hash_shingles, total_text_bytes(docs)
    ).mapInArrow(build_sets, schema)


def _distinct_within_rows(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    rows = offsets_to_row_indices(offsets)
    distinct_mask = changes(rows, hashes)
    return rows[distinct_mask], hashes[distinct_mask]


def _explode_signatures(
    shingle_sets: DataFrame, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Return one row per set and ``signature``. ``centrality`` is the mean frequency of the set's tokens.

    Each shared token flips one bitmap bit, so Hamming distance is a lower bound on the number of differing tokens.
    """
    tokens = shingle_sets.select("digest", explode("tokens").alias("token"))
    # Nearly all shared tokens occur in exactly two texts, so filtering them out keeps this table small.
    token_counts = materialize_compacted(
        tokens.groupBy("token").agg(row_count()).filter("n_rows > 2")
    )
    frequent_tokens = coalesce_partitions(
        salted_join(tokens, token_counts, ["token"], token_counts, ["digest"])
    )
    frequent_tokens = frequent_tokens.groupBy("digest").agg(
        collect_list(struct("token", "n_rows")).alias("frequent")
    )
    sets_with_counts = shingle_sets.join(frequent_tokens, "digest", "left").select(
        "digest",
        "size",
        "n_shared",
        "tokens",
        col("frequent.token").alias("counted"),
        "frequent.n_rows",
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["tokens"])
            frequencies = _lookup_token_frequencies(batch)
            sizes = batch["size"].to_numpy()
            rows, signatures = compute_signatures(
                sizes,
                offsets_to_row_indices(offsets),
                values,
                frequencies,
                threshold,
                class_limits,
            )
            base_columns = {
                name: batch[name].take(rows) for name in ("digest", "size", "n_shared")
            }
            base_columns |= dict(
                zip(_BITMAP_COLUMNS, _build_bitmaps(values, offsets).take(rows, axis=1))
            )
            centrality = segment_sums(frequencies, offsets) / sizes
            yield pa.record_batch(
                base_columns | {"centrality": centrality[rows], "signature": signatures}
            )

    long_fields = ", ".join(
        f"{name} long" for name in ("digest", "size", "n_shared", *_BITMAP_COLUMNS)
    )
    return sets_with_counts.mapInArrow(
        generate_signatures, f"{long_fields}, centrality double, signature long"
    )


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bitmaps = np.zeros((len(_BITMAP_COLUMNS), len(offsets) - 1), np.int64)
    np.bitwise_xor.at(
        bitmaps,
        ((tokens >> 6) % len(_BITMAP_COLUMNS), offsets_to_row_indices(offsets)),
        1 << (tokens & 63),
    )
    return bitmaps


def _lookup_token_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each of the batch's ``tokens``, defaulting to 2 if not in ``counted``."""
    indices = pc.index_in(batch["tokens"].flatten(), batch["counted"].flatten())
    return batch["n_rows"].flatten().take(indices).fill_null(2).to_numpy()


def _find_linked_groups(
    signatures: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``group`` of each ``digest`` that has at least one near duplicate."""
    set_summary = struct("centrality", "digest", "size", "n_shared", *_BITMAP_COLUMNS)
    members = signatures.select("signature", "digest", set_summary.alias("a"))
    centers = materialize_compacted(
        members.groupBy("signature")
        .agg(F.max("a").alias("b"), row_count())
        .filter("n_rows > 1")
    )
    center_pairs = salted_join(
        members, centers, ["signature"], centers, ["digest"]
    ).filter("a.digest != b.digest")
    groups = _find_components(
        _verify_candidates(coalesce_partitions(center_pairs), shingle_sets, threshold)
    )

    members = members.join(groups, "digest", "left").withColumn(
        "group", coalesce("group", "digest")
    )
    cross_group_edges = _verify_candidates(
        _find_cross_group_pairs(members, centers), shingle_sets, threshold
    )
    if cross_group_edges.isEmpty():
        return groups
    return _find_components(cross_group_edges.unionByName(groups.toDF("a", "b")))


def _find_cross_group_pairs(
    members: DataFrame, signature_counts: DataFrame
) -> DataFrame:
    """Return cross-group pairs that share a signature. Each signature's largest group appears on one side only."""
    group_sizes = coalesce_partitions(
        members.groupBy("signature", "group").agg(row_count())
    )
    largest_group = F.max(struct("n_rows", "group"))["group"].alias("largest")
    # Skip signatures with only two sets, since that pair has already been compared.
    is_unresolved = ((count("*") > 1) & (F.sum("n_rows") > 2)).alias("is_open")
    unresolved_signatures = coalesce_partitions(
        group_sizes.groupBy("signature")
        .agg(largest_group, is_unresolved)
        .filter("is_open")
        .drop("is_open")
    )
    unresolved_members = materialize_compacted(
        salted_join(
            members, unresolved_signatures, ["signature"], signature_counts, ["digest"]
        )
    )
    smaller_group_members = unresolved_members.filter("group != largest").selectExpr(
        "signature", "a AS b", "group AS other"
    )
    pairs = salted_join(
        unresolved_members,
        smaller_group_members,
        ["signature"],
        signature_counts,
        ["digest"],
    )
    return pairs.filter("group = largest OR group < other")


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the digests ``a`` and ``b`` of the distinct candidate pairs that meet the Jaccard threshold."""

    def meets_threshold(overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    def select_tokens(side: str) -> DataFrame:
        return shingle_sets.select(
            col("digest").alias(side), col("tokens").alias(f"tokens_{side}")
        )

    combined_size = col("a.size") + col("b.size")
    hamming_distance = sum(
        bit_count(col("a")[name].bitwiseXOR(col("b")[name])) for name in _BITMAP_COLUMNS
    )
    bitmap_bound = shiftright(
        col("a.n_shared") + col("b.n_shared") - hamming_distance, 1
    )
    filtered_candidates = candidates.filter(
        meets_threshold(least("a.n_shared", "b.n_shared", bitmap_bound), combined_size)
    )
    pairs = materialize_compacted(
        filtered_candidates.select("a.digest", "b.digest", combined_size)
        .toDF("a", "b", "sizes")
        .distinct()
    )
    if pairs.isEmpty():
        return pairs.select("a", "b")
    pair_counts = coalesce_partitions(pairs.groupBy("b").agg(row_count()))
    pairs = salted_join(
        pairs.join(select_tokens("a"), "a"),
        select_tokens("b"),
        ["b"],
        pair_counts,
        ["a"],
    )
    overlap = size(array_intersect("tokens_a", "tokens_b")).cast("long")
    return materialize_compacted(
        pairs.filter(meets_threshold(overlap, col("sizes"))).select("a", "b")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("digest", "group")
