"""Vectorised text processing with numpy, over Arrow batches of a few megabytes each."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstar.llm.frames import text_or_empty, with_struct_fields

BATCH_BYTES = 4 * 2**20
# Lookup table indexed by byte value: True for every byte except ASCII whitespace.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)


def with_batch_columns(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], dict],
    schema: str,
    input_col: Column | None = None,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``batch_fn`` to each batch of ``input_col`` (default: text as bytes)."""
    use_small_batches(docs.sparkSession)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch_fn(batch)
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return with_struct_fields(
        docs,
        process_batches.asNondeterministic()(
            text_or_empty().cast("binary") if input_col is None else input_col
        ),
    )


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *data: object
) -> Callable[[], Built]:
    """Broadcast plain data of bounded size and return a getter that caches ``factory(*data)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit dtype. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        {"f": "f8", "u": "u8"}.get(values.dtype.kind, "i8"),
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into bytes and offsets. The texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    data, offsets = flatten_bytes(texts)
    return segment_sums(mix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's list, returning the flattened values and per-text offsets."""
        values, offsets = flatten_lists(lists.take(self.codes))
        return values, offsets[self.offsets]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``size``-word shingle hashes and per-text offsets. A shorter, non-empty text is one shingle."""
        lengths = np.diff(self.offsets)
        n_shingles = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, size))
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = hash_texts(
            self.vocabulary
        )[self.codes]
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(size):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        return hashes[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)


def split_words(
    texts: pa.Array, lower: bool = True, in_word: np.ndarray = NON_WHITESPACE_MASK
) -> Words:
    """Split texts into maximal runs of bytes in the ``in_word`` mask, lowercasing ASCII first if ``lower`` is set."""
    data, offsets = flatten_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = np.frombuffer(data.tobytes().translate(in_word.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class WordIndex:
    """Hash-sorted index of distinct ``words``. Lookups use binary search, so they never scan the whole index."""

    _HASHED_AT_ONCE = 2**14

    def __init__(self, words: pa.Array):
        self.words = words[:0]
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int64)
        self.extend(words)

    def extend(self, words: pa.Array) -> None:
        hashes, order = self._by_hash(words)
        insertion_points = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insertion_points, hashes)
        self._places = np.insert(
            self._places, insertion_points, len(self.words) + order
        )
        self.words = pa.concat_arrays([self.words, words])

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1. Bytes are compared, so hash collisions can only cause false negatives."""
        indices = np.full(len(words), -1)
        if len(self.words):
            hashes, order = self._by_hash(words)
            indices[order] = self._places.take(
                np.searchsorted(self._hashes, hashes), mode="clip"
            )
            indices[
                pc.not_equal(self.words.take(indices), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return indices

    def _by_hash(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.empty(len(words), np.uint64)
        for start in range(0, len(words), self._HASHED_AT_ONCE):
            hashes[start : start + self._HASHED_AT_ONCE] = hash_texts(
                words[start : start + self._HASHED_AT_ONCE]
            )
        order = np.argsort(hashes)
        return hashes[order], order


class WordCache:
    """Memoise an expensive function of distinct words, caching up to ``capacity`` results without eviction."""

    _CALL_WORDS = 2**14

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], pa.Array],
        capacity: int = 2**19,
        max_bytes: int = 2**24,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._known = WordIndex(pa.array([], pa.binary()))
        self._results = compute_fn([])

    def __call__(self, words: pa.Array) -> pa.Array:
        indices = self._known.places(words)
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._known.words) + np.arange(len(misses))
        misses_np = misses.to_numpy(zero_copy_only=False)
        chunks = (
            misses_np[start : start + self._CALL_WORDS].tolist()
            for start in range(0, len(misses), self._CALL_WORDS)
        )
        results = pa.concat_arrays([self._results, *map(self._compute, chunks)])
        if (
            len(results) <= self._capacity
            and self._known.words.nbytes + misses.nbytes <= self._max_bytes
        ):
            self._known.extend(misses)
            self._results = results
        return results.take(indices)
