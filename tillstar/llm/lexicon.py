"""Count-based word continuation probabilities, interpolated with the attention layer's predictions.

A small layer cannot memorize a vocabulary, so on its own it incurs loss on every subword of even very frequent
words. Its within-word predictions are therefore interpolated, using absolute discounting (Ney, Essen and Kneser,
1994), with counts of whole words and of subword bigrams in distinct words. Word-initial subwords and end-of-sequence
(EOS) are predicted by the layer alone. The remaining mass backs off to subwords, so no word is out of vocabulary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from tillstar.llm.batches import (
    WordIndex,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)
from tillstar.llm.frames import materialize
from tillstar.llm.word_counts import most_frequent_words

MAX_LEXICON_ENTRIES = 2**18


@dataclass(frozen=True)
class Continuations:
    """Frequent id sequences, with probabilities given their first id (``shares``) and backoff weights per first id."""

    index: WordIndex
    shares: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, sequence_counts: DataFrame, eos_id: int, limit: int) -> "Continuations":
        """Build from materialized counts, discounting each by one so a single occurrence cannot boost its own score."""
        by_first_id = sequence_counts.groupBy(
            substring("word", 1, id_type(eos_id).itemsize).alias("first")
        )
        sums = by_first_id.agg(F.sum("count").alias("count")).toArrow()
        totals = np.ones(eos_id + 1)
        totals[unpack_ids(sums["first"].combine_chunks(), eos_id)[0]] = sums[
            "count"
        ].to_numpy()

        top_sequences = most_frequent_words(sequence_counts.filter("count > 1"), limit)
        sequences = top_sequences["word"].combine_chunks().cast(pa.binary())
        ids, offsets = unpack_ids(sequences, eos_id)
        first_ids = ids[offsets[:-1]]
        discounted_counts = top_sequences["count"].to_numpy() - 1
        backoff_weights = (
            1 - np.bincount(first_ids, discounted_counts, eos_id + 1) / totals
        )
        return cls(
            WordIndex(sequences),
            np.append(discounted_counts / totals[first_ids], 0),
            backoff_weights,
        )

    def shares_of(self, sequences: pa.Array) -> np.ndarray:
        return self.shares[self.index.places(sequences)]

    def shares_of_numbers(self, sequences: np.ndarray) -> np.ndarray:
        """Fast path of :meth:`shares_of` for fixed-length sequences, each encoded as one integer."""
        known_sequences = flatten_bytes(self.index.words)[0].view(sequences.dtype)
        return self.shares.take(
            pc.index_in(sequences, pa.array(known_sequences)).fill_null(-1).to_numpy()
        )


@dataclass(frozen=True)
class Lexicon:
    """Statistics for whole ``words`` and their subword ``pairs``. ``starts_word`` is indexed by id, with EOS last."""

    starts_word: np.ndarray
    words: Continuations
    pairs: Continuations

    def log_probabilities(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        token_probs: np.ndarray,
        boundary_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the natural log probability of each text. Each text's ids must include EOS.

        At each position, ``token_probs`` is the attention layer's probability for the observed id, and
        ``boundary_probs`` is its probability that the previous word ends there.
        """
        eos_id = len(self.starts_word) - 1
        word_offsets = _find_word_boundaries(ids, offsets, self.starts_word)
        word_starts = word_offsets[:-1]
        words = to_binary_array(ids, word_offsets * ids.itemsize).dictionary_encode()
        codes, (dictionary_ids, dictionary_offsets) = (
            words.indices.to_numpy(),
            unpack_ids(words.dictionary, eos_id),
        )
        pair_probs = self.pairs.shares_of_numbers(
            _encode_pairs(dictionary_ids, dictionary_offsets, eos_id)
        )

        transition_probs = token_probs.copy()
        transition_probs[word_starts] = boundary_probs[word_starts]
        transition_probs = np.roll(transition_probs, -1) * self.pairs.left_over.take(
            ids
        )
        transition_probs += pair_probs.take(
            concat_ranges(dictionary_offsets.take(codes), np.diff(word_offsets))
        )
        backoff_log_probs = segment_sums(
            np.log(transition_probs), word_offsets
        ) + np.log(self.words.left_over).take(ids[word_starts])
        word_probs = self.words.shares_of(words.dictionary).take(codes)
        suffix_log_probs = np.log(
            word_probs + np.exp(backoff_log_probs),
            out=backoff_log_probs,
            where=word_probs > 0,
        )

        text_offsets = np.searchsorted(word_starts, offsets)
        start_probs = token_probs[word_starts] / boundary_probs[word_starts]
        start_probs[text_offsets[:-1]], suffix_log_probs[text_offsets[1:] - 1] = (
            token_probs[offsets[:-1]],
            0,
        )
        return segment_sums(np.log(start_probs) + suffix_log_probs, text_offsets)


def fit_lexicon(
    texts: DataFrame, starts_word: np.ndarray, limit: int = MAX_LEXICON_ENTRIES
) -> Lexicon:
    """Count the words in the packed ``ids`` and keep the most frequent words and bigrams, up to ``limit`` of each."""
    eos_id = len(starts_word) - 1

    def count_batch_words(
        ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        words = to_binary_array(
            ids, _find_word_boundaries(ids, offsets, starts_word) * ids.itemsize
        ).dictionary_encode()
        return words.dictionary, np.bincount(words.indices.to_numpy())

    word_counts = _count_packed_sequences(texts, eos_id, count_batch_words)
    pair_counts = _count_pairs(word_counts.select(col("word").alias("ids")), eos_id)
    return Lexicon(
        starts_word,
        Continuations.of(word_counts, eos_id, limit),
        Continuations.of(pair_counts, eos_id, limit),
    )


def find_frequent_pairs(
    texts: DataFrame, eos_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first ids, second ids and counts of the most frequent bigrams in the packed ``ids``."""
    top_pairs = most_frequent_words(
        _count_pairs(texts, eos_id), MAX_LEXICON_ENTRIES
    ).sort_by("word")
    ids = unpack_ids(top_pairs["word"].combine_chunks(), eos_id)[0].astype(np.intp)
    return ids[::2], ids[1::2], top_pairs["count"].to_numpy()


def id_type(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size)


def unpack_ids(packed: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary-packed id sequences into a flat id array and offsets."""
    data, offsets = flatten_bytes(packed)
    ids = data.view(id_type(vocab_size))
    return ids, offsets // ids.itemsize


def _find_word_boundaries(
    ids: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    is_boundary = np.append(starts_word.take(ids), True)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_pairs(ids: np.ndarray, offsets: np.ndarray, eos_id: int) -> np.ndarray:
    """Encode each id and its successor (EOS at the end of a sequence) as one double-width integer."""
    next_ids = np.roll(ids, -1)
    next_ids[offsets[offsets > 0] - 1] = eos_id
    return np.column_stack((ids, next_ids)).ravel().view(f"u{2 * ids.itemsize}")


def _pack_each(values: np.ndarray) -> pa.Array:
    return to_binary_array(values, np.arange(len(values) + 1) * values.itemsize)


def _count_pairs(texts: DataFrame, eos_id: int) -> DataFrame:
    def count_batch_pairs(
        ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        pairs, counts = np.unique(
            _encode_pairs(ids, offsets, eos_id), return_counts=True
        )
        return _pack_each(pairs), counts

    return _count_packed_sequences(texts, eos_id, count_batch_pairs)


def _count_packed_sequences(
    texts: DataFrame, eos_id: int, count_fn: Callable
) -> DataFrame:
    """Sum the per-batch output of ``count_fn`` into a materialized ``count`` per packed sequence (``word``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, counts = count_fn(*unpack_ids(batch["ids"], eos_id))
            yield pa.record_batch({"word": sequences, "count": counts})

    partial_counts = texts.select("ids").mapInArrow(
        count_batches, "word binary, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
