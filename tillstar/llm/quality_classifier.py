"""A fastText-style quality classifier using averaged word and character n-gram embeddings (Joulin et al., 2016).

Stochastic gradient descent runs in parallel on shards of a labelled sample, and Spark averages the shard
models after each pass. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstar.llm.batches import (
    Words,
    to_list_array,
    changes,
    flatten_bytes,
    flatten_lists,
    hash_texts,
    mix64,
    lengths_to_offsets,
    cache_per_worker,
    offsets_to_row_indices,
    segment_sums,
    split_words,
    use_small_batches,
    with_batch_columns,
)
from tillstar.llm.frames import coalesce_partitions
from tillstar.llm.sampling import MAX_TRAINING_ROWS, training_sample

_NGRAM_LENGTHS = (3, 4)
# Two embeddings are reserved outside the hashed range: end of text, and a word that repeats the previous word.
_END, _REPEAT, _FIRST_HASHED = 0, 1, 2
_NUM_SHARDS = 4
_TEXT_BATCH_SIZE = 128
_MIN_STEPS = 2000
_WEIGHTS_PER_SLICE = 2**16


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one row of ``embeddings`` per hash bucket, and the ``output`` layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray


def fit_quality_model(
    examples: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    buckets: int = 2**18,
    embedding_dim: int = 8,
    passes: int = 3,
    learning_rate: float = 0.1,
) -> QualityModel:
    """Train a model to predict ``label`` (1 for good, 0 for bad) from ``text`` on at most ``max_training_rows`` examples.

    Examples with a null or any other label are ignored. If none remain, the model scores every text 0.5.
    Training is deterministic for a given set of examples.
    """
    spark = examples.sparkSession
    use_small_batches(spark)
    sample, labels = training_sample(
        examples.filter("label IN (0, 1)"),
        max_training_rows,
        _NUM_SHARDS,
        balanced=False,
    )
    # The last two rows are the output layer. It is randomly initialised so the embeddings can start at zero.
    weights = np.zeros((buckets + 2, embedding_dim), np.float32)
    weights[-2:] = np.random.default_rng(0).normal(size=(2, embedding_dim)) / np.sqrt(
        embedding_dim
    )

    def run_training_pass(
        initial_weights: np.ndarray, lr_range: tuple[float, float]
    ) -> np.ndarray:
        broadcast_weights = spark.sparkContext.broadcast(initial_weights)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            shard_weights = broadcast_weights.value.copy()
            targets = np.array(labels, int)[shard["label"].to_numpy()]
            _train_sgd(
                shard_weights[:-2],
                shard_weights[-2:],
                _build_feature_bags(shard["text"].combine_chunks(), buckets),
                targets,
                lr_range,
            )
            return _slice_weights(
                shard_weights.ravel(), shard["shard"][0].as_py(), len(shard)
            )

        slices = sample.groupBy("shard").applyInArrow(
            train_shard, "at long, shard long, n_rows long, values array<float>"
        )
        averaged_slices = (
            coalesce_partitions(slices)
            .groupBy("at")
            .applyInArrow(_average_slice, "at long, values array<float>")
        )
        averaged_table = coalesce_partitions(averaged_slices).toArrow()
        updated_weights = initial_weights.copy()
        broadcast_weights.destroy()
        for offset, mean in zip(
            averaged_table["at"].to_pylist(), averaged_table["values"]
        ):
            updated_weights.ravel()[
                offset : offset + len(mean)
            ] = mean.values.to_numpy()
        return updated_weights

    for lr_range in pairwise(np.linspace(learning_rate, 0, passes + 1)):
        weights = run_training_pass(weights, lr_range)
    return QualityModel(weights[:-2], weights[-2:])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Null or blank text is scored using only the end-of-text embedding. Rows are scored independently.
    See :mod:`tillstar.llm` for other edge cases.
    """
    # A two-class softmax needs only the difference between the logits, which is linear in the embeddings.
    get_log_odds = cache_per_worker(
        docs.sparkSession,
        np.asarray,
        model.embeddings @ (model.output[1] - model.output[0]),
    )

    def score_batch(texts: pa.Array) -> dict:
        log_odds = get_log_odds()
        words = split_words(texts, lower=False)
        features, offsets = _word_features(words.vocabulary, len(log_odds))
        repeat_weights = _repeat_weights(words, np.diff(offsets))
        total_log_odds = segment_sums(
            segment_sums(log_odds[features], offsets)[words.codes], words.offsets
        )
        n_features = segment_sums(np.diff(offsets)[words.codes], words.offsets)
        mean_log_odds = (
            total_log_odds + repeat_weights * log_odds[_REPEAT] + log_odds[_END]
        ) / (n_features + repeat_weights + 1)
        scores = (1 + np.tanh(mean_log_odds / 2)) / 2
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_batch_columns(docs, score_batch, "score double, predicted int")


def _slice_weights(weights: np.ndarray, shard_id: int, n_rows: int) -> pa.Table:
    starts = np.arange(0, len(weights), _WEIGHTS_PER_SLICE)
    shard_metadata = {
        "shard": np.full(len(starts), shard_id),
        "n_rows": np.full(len(starts), n_rows),
    }
    return pa.table(
        {
            "at": starts,
            **shard_metadata,
            "values": to_list_array(weights, np.append(starts, len(weights))),
        }
    )


def _average_slice(slices: pa.Table) -> pa.Table:
    """Average one weight slice across shards, weighted by row count and summed in a deterministic order."""
    slices = slices.sort_by("shard")
    values = flatten_lists(slices["values"].combine_chunks())[0].reshape(
        len(slices), -1
    )
    mean = np.average(values, axis=0, weights=slices["n_rows"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"at": slices["at"][:1], "values": [mean]})


def _word_features(vocabulary: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets for each word and the character n-grams of ``<word>``, with per-word offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(b"<", vocabulary, b">", b"")
    )
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_hashes = segment_sums(
        mix64(np.arange(256))[data], np.append(char_starts, len(data))
    )
    offsets = np.searchsorted(char_starts, offsets)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(char_hashes)
    )

    # One row per character, one column per n-gram length. A word's last character starts no n-gram, so its row holds the word hash.
    ngram_hashes, hashes = [], char_hashes
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes = hashes * np.uint64(31) + np.roll(char_hashes, 1 - length)
        if length in _NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    hashes = np.column_stack(ngram_hashes)
    is_valid = remaining_chars[:, None] >= _NGRAM_LENGTHS
    hashes[offsets[1:] - 1, 0], is_valid[offsets[1:] - 1, 0] = (
        hash_texts(vocabulary),
        True,
    )
    features = (
        _FIRST_HASHED + (hashes[is_valid] >> 32) * (buckets - _FIRST_HASHED) // 2**32
    )
    return features.astype(np.int32), lengths_to_offsets(
        segment_sums(is_valid.ravel(), offsets * len(_NGRAM_LENGTHS))
    )


def _repeat_weights(words: Words, n_features: np.ndarray) -> np.ndarray:
    """Count, per text, the features of words that repeat the previous word. Averaging alone cannot capture repetition."""
    return segment_sums(
        n_features[words.codes]
        * ~changes(words.codes, offsets_to_row_indices(words.offsets)),
        words.offsets,
    )


def _build_feature_bags(
    texts: pa.Array, buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct bucket IDs and their relative frequencies."""
    bags = []
    for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
        words = split_words(
            texts[batch_start : batch_start + _TEXT_BATCH_SIZE], lower=False
        )
        features, offsets = _word_features(words.vocabulary, buckets)
        repeat_weights = _repeat_weights(words, np.diff(offsets))
        features, offsets = words.expand(to_list_array(features, offsets))
        for (start, end), repeat_weight in zip(pairwise(offsets), repeat_weights):
            bucket_ids, counts = np.unique_counts(features[start:end])
            bucket_ids = np.append(bucket_ids, (_END, _REPEAT))
            counts = np.append(counts, (1, repeat_weight))
            bags.append(
                (
                    bucket_ids.astype(np.int32),
                    (counts / counts.sum()).astype(np.float32),
                )
            )
    return bags


def _train_sgd(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    lr_range: tuple[float, float],
) -> None:
    """Run SGD in place, one text at a time, decaying the learning rate linearly over ``lr_range``.

    Small datasets are repeated to reach at least ``_MIN_STEPS`` steps.
    """
    rng = np.random.default_rng(len(bags))
    order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(-(-_MIN_STEPS // len(bags)))]
    )
    for index, learning_rate in zip(
        order, np.linspace(*lr_range, len(order), dtype=np.float32)
    ):
        bucket_ids, frequencies = bags[index]
        vectors = embeddings.take(bucket_ids, axis=0)
        hidden = frequencies @ vectors
        logits = output_weights @ hidden
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[labels[index]] -= 1
        # Scale the update so the step size of the mean embedding is independent of the number of features.
        embeddings[bucket_ids] = vectors - np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)),
            errors @ output_weights,
        )
        output_weights -= (
            learning_rate * np.outer(errors, hidden) / max(hidden @ hidden, 1)
        )
