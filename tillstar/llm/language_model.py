"""A small causal self-attention language model over subwords, trained on and applied to a whole corpus.

Training runs for one epoch. Texts are hash-partitioned into rounds, each four times the size of the previous
one, and each round into shards. Every shard trains a local copy of the weights, and Spark averages the
updates before the next round. To tokenize only once when training on and scoring the same corpus,
materialize the output of :func:`with_subwords` and pass the column name to both steps.

The attention layer predicts every subword. Within a word, :mod:`tillstar.llm.lexicon` refines those predictions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from sentencepiece import SentencePieceProcessor

from tillstar.llm.attention import Attention, Optimiser, Weights, build_windows
from tillstar.llm.batches import (
    WordCache,
    Words,
    to_binary_array,
    cache_per_worker,
    segment_sums,
    find_run_offsets,
    split_words,
    use_small_batches,
    with_batch_columns,
)
from tillstar.llm.frames import materialize
from tillstar.llm.lexicon import (
    Lexicon,
    fit_lexicon,
    find_frequent_pairs,
    id_type,
    unpack_ids,
)
from tillstar.llm.tables import read_piece_model

_WINDOWS_PER_STEP = 256
_SCORING_BATCH_WINDOWS = 1024
_WORDS_PER_SHARD = 2**21
_ROUND_GROWTH_FACTOR = 4
_SCORING_BATCH_SUBWORDS = 2**19
_CLASS_PASSES = 12


class SubwordTokenizer:
    """Encodes the ASCII-lowercased words of each text as subword ids."""

    def __init__(self, piece_model: bytes):
        self._processor = SentencePieceProcessor(model_proto=piece_model)
        self._encoded = WordCache(self._of_words)

    def starts_word(self) -> list[bool]:
        """Return whether each subword id starts a word."""
        return [
            self._processor.id_to_piece(piece_id).startswith("▁")
            for piece_id in range(len(self._processor))
        ]

    def packed(self, words: Words) -> pa.Array:
        """Return each text's ids packed as binary, which Spark transfers much faster than integer arrays."""
        ids, offsets = words.expand(self._encoded(words.vocabulary))
        return to_binary_array(ids, offsets * ids.itemsize)

    def _of_words(self, words: list[bytes]) -> pa.Array:
        arrow_type = pa.from_numpy_dtype(id_type(len(self._processor)))
        return pa.array(
            self._processor.encode(words, num_threads=1), pa.list_(arrow_type)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its vocabulary is the ``piece_model`` ids, followed by end-of-sequence (EOS) and padding.

    ``classes`` maps each id to the class the attention layer predicts, and ``log_shares`` to its log probability
    within that class. Word-initial classes come last. Without a ``lexicon``, only the attention layer is used.
    """

    piece_model: bytes
    classes: np.ndarray
    log_shares: np.ndarray
    weights: Weights
    stride: int
    lexicon: Lexicon | None = None

    @property
    def padding(self) -> int:
        return len(self.classes) - 1

    @property
    def end(self) -> int:
        """The EOS id. It follows the last subword id, so it equals the subword vocabulary size."""
        return self.padding - 1

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return build_windows(
            ids,
            offsets,
            len(self.weights.positions),
            self.stride,
            self.end,
            self.padding,
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text's ids followed by EOS."""
        log_probs = np.zeros(len(offsets) - 1)
        for start, stop in pairwise(
            find_run_offsets(offsets[:-1] // _SCORING_BATCH_SUBWORDS)
        ):
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            targets, token_probs, boundary_probs = self._predictions(
                ids[offsets[start] : offsets[stop]], batch_offsets
            )
            batch_offsets += np.arange(len(batch_offsets))
            if self.lexicon is None:
                log_probs[start:stop] = segment_sums(np.log(token_probs), batch_offsets)
            else:
                log_probs[start:stop] = self.lexicon.log_probabilities(
                    targets, batch_offsets, token_probs, boundary_probs
                )
        return log_probs / np.log(10)

    def _predictions(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids with EOS after each text, their probabilities, and the word-boundary probability at each."""
        windows, _ = self.windows(ids, offsets)
        batch_outputs = []
        for start in range(0, len(windows), _SCORING_BATCH_WINDOWS):
            batch = windows[start : start + _SCORING_BATCH_WINDOWS].astype(np.intp)
            layer = Attention(self.weights, batch[:, :-1], self.stride)
            batch_outputs.append(
                layer.probabilities(
                    self.classes.take(batch[:, -self.stride :]), self._first_start_class
                )
            )
        targets = windows[:, -self.stride :].ravel()
        non_padding_mask = targets != self.padding
        class_probs, boundary_probs = (
            np.concatenate(values)[non_padding_mask] for values in zip(*batch_outputs)
        )
        targets = targets[non_padding_mask]
        return (
            targets.astype(id_type(self.end)),
            class_probs * np.exp(self.log_shares).take(targets),
            boundary_probs,
        )

    @cached_property
    def _first_start_class(self) -> int:
        return (
            0
            if self.lexicon is None
            else self.classes[:-1][self.lexicon.starts_word].min()
        )

    def learn(self, ids: np.ndarray, offsets: np.ndarray, optimiser: Optimiser) -> None:
        """Train the weights in place on every window of the texts, in random order."""
        windows, _ = self.windows(ids, offsets)
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = windows.take(
                order[start : start + _WINDOWS_PER_STEP], axis=0
            ).astype(np.intp)
            inputs = batch[:, :-1]
            targets = batch[:, -self.stride :]
            layer = Attention(self.weights, inputs, self.stride)
            optimiser.step(
                inputs,
                layer.gradients(self.classes.take(targets), targets != self.padding),
            )


def with_subwords(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``subwords``, the packed subword ids of the lowercased text. A null or blank text has no ids."""
    get_tokenizer = cache_per_worker(
        docs.sparkSession, SubwordTokenizer, read_piece_model(model_path)
    )
    return with_batch_columns(
        docs,
        lambda texts: {"subwords": get_tokenizer().packed(split_words(texts))},
        "subwords binary",
    )


def train_language_model(
    docs: DataFrame,
    subwords_col: str | None = None,
    model_path: str | None = None,
    dimensions: int = 8,
    classes: int = 16,
    context: int = 16,
    stride: int = 12,
    rounds: int = 3,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Train on every subword of every text. ``subwords_col`` may name a column tokenized with the same model file.

    Windows of ``context`` subwords advance by ``stride``, so each subword is predicted from at least
    ``context - stride + 1`` preceding subwords. The defaults are sized to score a whole corpus on CPUs; more
    ``dimensions`` and ``classes`` improve the fit at proportional cost. The driver collects only aggregates the size
    of the vocabulary or the weights, plus a fixed number of the most frequent words and bigrams. On an empty
    corpus the model keeps its initial weights.
    """
    if not 1 <= stride <= context or classes < 2:
        raise ValueError(
            "The stride must be from 1 to the context, and there must be two classes or more."
        )
    if subwords_col is None:
        docs = materialize(with_subwords(docs, model_path).select("doc_id", "subwords"))
        subwords_col = "subwords"
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        xxhash64("doc_id", _bytes_or_empty(subwords_col)).alias("draw"),
        _bytes_or_empty(subwords_col).alias("ids"),
    )

    piece_model = read_piece_model(model_path)
    starts_word = np.append(SubwordTokenizer(piece_model).starts_word(), True)
    counts = _count_subwords(texts.select("ids"), len(starts_word) - 1)
    id_to_class, in_class_log_probs = _fit_context_classes(
        counts, starts_word, classes, *find_frequent_pairs(texts, len(counts) - 1)
    )
    weights = Weights.initial(
        len(id_to_class), id_to_class.max() + 1, dimensions, context
    )
    model = LanguageModel(
        piece_model,
        np.append(id_to_class, 0),
        np.append(in_class_log_probs, 0),
        weights,
        stride,
    )

    round_sizes = [_ROUND_GROWTH_FACTOR**round_index for round_index in range(rounds)]
    for round_index, n_buckets in enumerate(round_sizes):
        first_bucket = sum(round_sizes[:round_index])
        round_texts = texts.filter(
            pmod("draw", lit(sum(round_sizes))).between(
                first_bucket, first_bucket + n_buckets - 1
            )
        )
        n_shards = (
            int(counts[starts_word].sum())
            * n_buckets
            // sum(round_sizes)
            // _WORDS_PER_SHARD
            + 1
        )
        shards = (
            round_texts.repartition(n_shards, "draw")
            .sortWithinPartitions("draw")
            .select("ids")
        )
        model = _train_round(model, shards, learning_rate / 2**round_index)
    return replace(model, lexicon=fit_lexicon(texts, starts_word))


def score_with_language_model(
    docs: DataFrame, model: LanguageModel, subwords_col: str | None = None
) -> DataFrame:
    """Add ``score`` (the text's log10 probability), ``n_subwords`` and per-subword ``perplexity``.

    The model lowercases words and ignores the whitespace between them. EOS counts as a subword,
    and is the only subword of a null or blank text. Each row is scored independently.
    If ``subwords_col`` names a column from :func:`with_subwords`, it is used instead of the text. See
    :mod:`tillstar.llm` for other edge cases.
    """
    schema = "score double, n_subwords long, perplexity double"

    def score_batch(packed: pa.Array) -> dict:
        ids, offsets = unpack_ids(packed, model.end)
        scores = model.log10_probabilities(ids, offsets)
        lengths = np.diff(offsets) + 1
        return {
            "score": scores,
            "n_subwords": lengths,
            "perplexity": 10 ** (-scores / lengths),
        }

    if subwords_col is not None:
        return with_batch_columns(
            docs, score_batch, schema, _bytes_or_empty(subwords_col)
        )
    get_tokenizer = cache_per_worker(
        docs.sparkSession, SubwordTokenizer, model.piece_model
    )
    return with_batch_columns(
        docs,
        lambda texts: score_batch(get_tokenizer().packed(split_words(texts))),
        schema,
    )


def _bytes_or_empty(column: str) -> Column:
    return coalesce(column, lit(b""))


def _count_subwords(texts: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the corpus count of each subword, followed by the EOS count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size + 1)
        for batch in batches:
            ids, _ = unpack_ids(batch["ids"], vocab_size)
            totals += np.append(np.bincount(ids, minlength=vocab_size), len(batch))
        yield _to_sparse_batch(totals)

    return _sum_partition_vectors(texts, count_partition, vocab_size + 1)


def _assign_frequency_classes(
    counts: np.ndarray, starts_word: np.ndarray, classes_per_group: int
) -> np.ndarray:
    """Bin ids into classes of roughly equal total count, with word-internal classes before word-initial ones."""
    classes = np.zeros(len(counts), np.int64)
    for is_word_start in (False, True):
        ids = np.flatnonzero(starts_word == is_word_start)
        ids = ids[np.argsort(-counts[ids], kind="stable")]
        cumulative_fraction = (np.cumsum(counts[ids]) - counts[ids]) / counts[ids].sum()
        classes[ids] = is_word_start * classes_per_group + (
            cumulative_fraction * classes_per_group
        ).astype(np.int64)
    return classes


def _fit_context_classes(
    counts: np.ndarray,
    starts_word: np.ndarray,
    n_classes: int,
    prev_ids: np.ndarray,
    next_ids: np.ndarray,
    pair_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster ids by their bigram counts, and return each id's class and log probability within that class.

    Context is a poor predictor of the next subword's frequency, so :func:`_assign_frequency_classes` is only a seed.
    Each pass moves ids to the class of their group (word-initial or internal) that best fits their preceding ids.
    """
    counts = counts + 0.1
    classes_per_group = n_classes // 2
    classes = _assign_frequency_classes(counts, starts_word, classes_per_group)
    ids_to_reassign = np.unique(next_ids)
    for _ in range(_CLASS_PASSES):
        log_likelihoods = np.zeros((2 * classes_per_group, len(counts)))
        next_classes = classes[next_ids]
        for class_id, log_likelihood in enumerate(log_likelihoods):
            context_counts = (
                np.bincount(
                    prev_ids, pair_counts * (next_classes == class_id), len(counts)
                )
                + counts / counts.sum()
            )
            log_likelihood += np.bincount(
                next_ids,
                pair_counts * np.log(context_counts / context_counts.sum())[prev_ids],
                len(counts),
            )
            log_likelihood[starts_word != (class_id >= classes_per_group)] = -np.inf
        classes[ids_to_reassign] = log_likelihoods[:, ids_to_reassign].argmax(axis=0)
    classes = np.unique(classes, return_inverse=True)[1]
    return classes, np.log(counts / np.bincount(classes, counts)[classes])


def _train_round(
    model: LanguageModel, shards: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train a copy of the weights on each partition, then average the copies weighted by subword count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights = model.weights.flat()
        n_subwords = 0
        local_model = replace(model, weights=model.weights.with_values(initial_weights))
        optimiser = Optimiser(local_model.weights, learning_rate)
        for batch in batches:
            ids, offsets = unpack_ids(batch["ids"], model.end)
            local_model.learn(ids, offsets, optimiser)
            n_subwords += len(ids) + len(batch)
        yield _to_sparse_batch(
            n_subwords * np.append(local_model.weights.flat() - initial_weights, 1.0)
        )

    flat_weights = model.weights.flat()
    sums = _sum_partition_vectors(shards, train_partition, len(flat_weights) + 1)
    return replace(
        model,
        weights=model.weights.with_values(flat_weights + sums[:-1] / max(sums[-1], 1)),
    )


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _sum_partition_vectors(
    df: DataFrame, partition_fn: Callable, length: int
) -> np.ndarray:
    """Sum the vectors that ``partition_fn`` yields for each partition in :func:`_to_sparse_batch` format."""
    partial_sums = df.mapInArrow(partition_fn, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(length)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector
