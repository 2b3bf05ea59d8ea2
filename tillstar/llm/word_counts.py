"""Corpus word counts and a smoothed unigram model that serves as the baseline for other language models."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log2,
    when,
    zeroifnull,
)

from tillstar.llm.batches import (
    WordIndex,
    Words,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    segment_sums,
    split_words,
    use_small_batches,
    with_batch_columns,
)
from tillstar.llm.frames import (
    DOCUMENT_KEY,
    key_columns,
    disable_broadcast,
    materialize,
    text_or_empty,
    join_findings,
)

END = b""
LOOKUP_FIELDS = "n_words long, n_common long, gain double, rare array<binary>"

_SMOOTHING = 0.1
_COMMON_WORDS = 2**19
_MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of ``word`` (bytes) and ``count``. The empty word is the end-of-text token."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count ASCII-lowercased words across all rows, plus one end-of-text token per row."""
    use_small_batches(docs.sparkSession)

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )
            yield pa.record_batch({"word": [END], "count": [len(batch)]})

    partial_counts_df = docs.select(
        text_or_empty().cast("binary").alias("text")
    ).mapInArrow(count_batch_words, "word binary, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = counts_df.agg(
        F.sum("count"), count("*"), F.sum(when(col("word") == END, col("count")))
    ).first()
    return WordCounts(counts_df, *(total or 0 for total in totals))


def score_by_word_counts(
    docs: DataFrame,
    counts: WordCounts,
    smoothing: float = _SMOOTHING,
    common_words: int = _COMMON_WORDS,
) -> DataFrame:
    """Add ``base_score``, the unigram log10 probability of each text's tokens with additive ``smoothing``.

    Out-of-vocabulary words share one extra vocabulary entry. Also adds ``n_tokens`` (words plus the
    end-of-text token) and ``n_known`` (in-vocabulary tokens). Null text has only the end-of-text token.
    At most ``common_words`` short, frequent words are broadcast; the rest are looked up with a join.
    See :mod:`tillstar.llm` for other edge cases.
    """
    look_up = common_word_lookup(counts, smoothing, common_words)
    texts = docs.select(*key_columns(), "text")
    lookup_df = with_batch_columns(
        texts, lambda batch: look_up(split_words(batch)), LOOKUP_FIELDS
    ).drop("text")
    scores_df = compute_base_scores(materialize(lookup_df), counts, smoothing)
    return join_findings(
        docs,
        scores_df,
        lambda finding: {
            name: finding[name] for name in scores_df.drop(*DOCUMENT_KEY).columns
        },
    )


def common_word_lookup(
    counts: WordCounts, smoothing: float = _SMOOTHING, common_words: int = _COMMON_WORDS
) -> Callable[[Words], dict]:
    """Build an executor-side function returning :data:`LOOKUP_FIELDS`: common-word ``gain`` and the ``rare`` words."""
    get_word_index = cache_per_worker(
        counts.table.sparkSession,
        _build_word_index,
        most_frequent_words(counts.table, common_words),
    )

    def look_up(words: Words) -> dict:
        index, frequencies = get_word_index()
        vocab_counts = frequencies[index.places(words.vocabulary)]
        is_rare = (vocab_counts == 0)[words.codes]
        rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
        return {
            "n_words": np.diff(words.offsets),
            "n_common": np.diff(words.offsets - rare_offsets),
            "gain": segment_sums(
                np.log10(1 + vocab_counts / smoothing)[words.codes], words.offsets
            ),
            "rare": to_list_array(
                words.vocabulary.take(words.codes[is_rare]), rare_offsets
            ),
        }

    return look_up


def compute_base_scores(
    lookup_df: DataFrame, counts: WordCounts, smoothing: float = _SMOOTHING
) -> DataFrame:
    """Compute one row of scores per ``id`` and ``digest`` from materialized :func:`common_word_lookup` output."""
    rare_df = (
        lookup_df.select(*DOCUMENT_KEY, "rare")
        .dropDuplicates(DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, explode("rare").alias("word"))
    )
    aggregations = (
        count("*").alias("rare_known"),
        F.sum(F.log10(1 + col("count") / smoothing)).alias("rare_gain"),
    )
    rare_df = (
        rare_df.join(disable_broadcast(counts.table), "word")
        .groupBy(*DOCUMENT_KEY)
        .agg(*aggregations)
    )

    # Each token's score is the out-of-vocabulary log probability plus the gain from its count.
    oov_log_prob = log10(
        smoothing / (counts.n_tokens + smoothing * (counts.n_distinct + 1))
    )
    end_gain = log10(1 + counts.n_texts / smoothing)
    score_cols = {
        "n_tokens": col("n_words") + 1,
        "n_known": col("n_common") + zeroifnull("rare_known") + min(counts.n_texts, 1),
        "base_score": (col("n_words") + 1) * oov_log_prob
        + col("gain")
        + zeroifnull("rare_gain")
        + end_gain,
    }
    common_df = lookup_df.select(
        *DOCUMENT_KEY, "n_words", "n_common", "gain"
    ).dropDuplicates(DOCUMENT_KEY)
    return (
        common_df.join(disable_broadcast(rare_df), DOCUMENT_KEY, "left")
        .withColumns(score_cols)
        .select(*DOCUMENT_KEY, *score_cols)
    )


def _build_word_index(common: pa.Table) -> tuple[WordIndex, np.ndarray]:
    """Return a word index and its counts, with a trailing 0 for words not in the index."""
    return WordIndex(common["word"].combine_chunks().cast(pa.binary())), np.append(
        common["count"].to_numpy(), 0
    )


def most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent short words, taking as many whole log-frequency buckets as fit within ``limit``."""
    short_words_df = counts_df.filter(length("word") <= _MAX_COMMON_WORD_BYTES)
    frequency_bucket = floor(4 * log2("count"))
    running_total = 0
    for bucket_id, n_words in sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total > limit:
            return short_words_df.filter(frequency_bucket > bucket_id).toArrow()
    return short_words_df.toArrow()
