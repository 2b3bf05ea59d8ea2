"""Detect fingerprints shared between texts, as a prefilter before shuffling larger payloads.

Most shingles and substrings in a corpus occur once. Filtering them out costs about six bytes each,
because a batch sends its fingerprints to each bucket as one packed row. Results are shuffled back the same way.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.batches import (
    to_list_array,
    changes,
    flatten_lists,
    offsets_to_row_indices,
    find_run_offsets,
    use_small_batches,
)
from tillstar.llm.frames import disable_broadcast, get_shuffle_partitions

Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_MULTIPLE_OWNERS = 0
_PACKED_SCHEMA = "bucket long, settled boolean, owners array<long>, marks array<int>"


def with_shared_fingerprints(
    texts: DataFrame, fingerprinter: Fingerprinter, corpus_bytes: int
) -> DataFrame:
    """Add ``marks``, the truncated fingerprints each text shares with another, for use by :func:`is_shared`.

    ``texts`` must be distinct. ``fingerprinter`` returns ascending row indices and 64-bit hashes for a
    batch of texts. There are no false negatives, and the false positive rate is about 1 in 3,000.
    A fingerprint shared within a batch is resolved locally and sent to its bucket about once per task,
    so even one that occurs in every text causes no skew.
    """
    use_small_batches(texts.sparkSession)
    n_buckets = max(
        2 * get_shuffle_partitions(texts.sparkSession),
        corpus_bytes // _TEXT_BYTES_PER_BUCKET,
    )
    n_owner_buckets = n_buckets // 2

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previously_shared = np.zeros(0, np.uint64)
        for batch in batches:
            rows, hashes = fingerprinter(batch["text"])
            owners = batch["digest"].to_numpy()[rows]
            unique_mask, shared_mask = _unique_and_shared_masks(rows, hashes)
            yield _pack_buckets(
                owners[shared_mask] % n_buckets,
                owners[shared_mask],
                hashes[shared_mask],
                True,
            )

            shared_hashes = np.unique(hashes[shared_mask])
            newly_shared = np.setdiff1d(
                shared_hashes, previously_shared, assume_unique=True
            )
            previously_shared = shared_hashes
            query_hashes = np.concatenate((hashes[unique_mask], newly_shared))
            query_owners = np.concatenate(
                (owners[unique_mask], np.full(len(newly_shared), _MULTIPLE_OWNERS))
            )
            yield _pack_buckets(
                (query_hashes >> 32) % n_buckets, query_owners, query_hashes, False
            )

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        owners, fingerprints = _find_shared_fingerprints(bucket)
        return pa.table(
            _pack_buckets(owners % n_owner_buckets, owners, fingerprints, True)
        )

    resolved_df = (
        texts.mapInArrow(emit_fingerprints, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve_bucket, _PACKED_SCHEMA)
    )
    shared_df = resolved_df.groupBy("bucket").applyInArrow(
        _group_by_owner, "digest long, marks array<int>"
    )
    return texts.join(disable_broadcast(shared_df), "digest", "left")


def is_shared(
    rows: np.ndarray, hashes: np.ndarray, shared_fingerprints: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes in a batch that appear in their row's ``shared_fingerprints``."""
    values, offsets = flatten_lists(shared_fingerprints)
    shared_keys = np.sort(
        np.append(
            offsets_to_row_indices(offsets) << 32 | values.view(np.uint32),
            np.iinfo(np.int64).max,
        )
    )
    query_keys = rows << 32 | hashes.astype(np.uint32)
    return shared_keys[np.searchsorted(shared_keys, query_keys)] == query_keys


def _unique_and_shared_masks(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of hashes unique to one row and shared across rows, flagging only the first occurrence per row."""
    order = np.argsort(hashes, kind="stable")
    order = order[changes(hashes[order], rows[order])]
    rows_per_hash = np.diff(find_run_offsets(hashes[order]))
    doc_frequency = np.zeros(len(hashes), np.int64)
    doc_frequency[order] = np.repeat(rows_per_hash, rows_per_hash)
    return doc_frequency == 1, doc_frequency > 1


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, hashes: np.ndarray, resolved: bool
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    offsets = find_run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "settled": np.full(len(offsets) - 1, resolved),
            "owners": to_list_array(owners[order], offsets),
            "marks": to_list_array(hashes[order].astype(np.int32), offsets),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (owners, offsets), (fingerprints, _) = (
        flatten_lists(bucket[name].combine_chunks()) for name in ("owners", "marks")
    )
    return (
        owners,
        fingerprints,
        np.repeat(bucket["settled"].to_numpy(), np.diff(offsets)),
    )


def _find_shared_fingerprints(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the owners and fingerprints of entries already known to be shared or sent to the bucket more than once."""
    owners, fingerprints, shared_mask = _unpack_bucket(bucket)
    unresolved = np.flatnonzero(~shared_mask)
    sorted_keys = np.sort(fingerprints[unresolved].astype(np.int64) << 32 | unresolved)
    counts = np.diff(find_run_offsets(sorted_keys >> 32))
    shared_mask[sorted_keys[np.repeat(counts > 1, counts)] & 0xFFFFFFFF] = True
    shared_mask &= owners != _MULTIPLE_OWNERS
    return owners[shared_mask], fingerprints[shared_mask]


def _group_by_owner(bucket: pa.Table) -> pa.Table:
    owners, fingerprints, _ = _unpack_bucket(bucket)
    order = np.argsort(owners)
    offsets = find_run_offsets(owners[order])
    return pa.table(
        {
            "digest": owners[order[offsets[:-1]]],
            "marks": to_list_array(fingerprints[order], offsets),
        }
    )
