"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the byte n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1. A few hundred landmark texts give a Nystroem approximation of the full kernel
(Williams and Seeger, 2001), and a one-vs-rest regression is fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from tillstar.llm.batches import (
    flatten_bytes,
    cache_per_worker,
    offsets_to_row_indices,
    use_small_batches,
    with_batch_columns,
)
from tillstar.llm.sampling import MAX_TRAINING_ROWS, training_sample

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 32
_SHARDS = 16
# Map ASCII digits, punctuation and whitespace to a space, since they carry little language signal.
_BYTE_NORMALIZATION_TABLE = np.array(
    [value if value > 0x7F or chr(value).isalpha() else 0x20 for value in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` bytes to feature indices of ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a boolean n-gram presence matrix for each small batch of texts, with one row per text."""
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            data, offsets = flatten_bytes(texts[start : start + _TEXT_BATCH_SIZE])
            symbols = _BYTE_NORMALIZATION_TABLE[data]
            row_starts = offsets_to_row_indices(offsets) << self.bits
            present = np.zeros((len(offsets) - 1 << self.bits) + 1, bool)
            hashes = np.zeros(len(data), np.uint32)
            for shift in range(min(self.longest, len(data))):
                hashes = (hashes[: len(data) - shift] + symbols[shift:]) * np.uint32(
                    0x9E3779B1
                )
                flat_indices = row_starts[shift:] + (hashes >> 32 - self.bits)
                cross_boundary = (offsets[:, None] - np.arange(1, shift + 1)).ravel()
                flat_indices[
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < len(flat_indices))
                    ]
                ] = -1
                present[flat_indices] = True
            yield present[:-1].reshape(len(offsets) - 1, -1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``weights`` is the landmark feature matrix, limited to ``columns``, times the coefficients."""

    languages: list[str]
    spectrum: NgramHasher
    columns: np.ndarray
    weights: np.ndarray


def fit_language_identifier(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = 256,
    ridge: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageIdentifier:
    """Fit a model that predicts ``lang`` from ``text`` on a class-balanced sample of up to ``max_training_rows`` rows.

    Rows with a null ``lang`` or no letters are excluded. Landmarks are also split evenly across
    languages. Only the landmarks and one small matrix per shard are collected to the driver.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    examples = docs.filter(_has_letter()).select(
        col("text"), col("lang").alias("label")
    )
    sample, languages = training_sample(
        examples, max_training_rows, _SHARDS, balanced=True
    )
    sample = sample.withColumn("text", _lower_bytes(col("text").cast("string")))
    packed = _select_landmarks(
        sample, max(landmarks // max(len(languages), 1), 1), hasher
    )
    if not len(packed):
        return LanguageIdentifier(
            [], hasher, np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
        )
    get_landmark_features = cache_per_worker(spark, _select_active_features, packed)

    def build_normal_equations(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        kernel = _project_texts(
            shard["text"].combine_chunks(), hasher, *get_landmark_features()
        ).astype(np.float64)
        targets = np.where(
            shard["label"].to_numpy()[:, None] == np.arange(len(languages)), 1.0, -1.0
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "sums": [(kernel.T @ np.hstack((kernel, targets))).tobytes()],
            }
        )

    partial_sums = sorted(
        sample.groupBy("shard")
        .applyInArrow(build_normal_equations, "shard long, sums binary")
        .collect()
    )
    gram, moments = np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(len(packed), -1),
        [len(packed)],
    )
    columns, features = _select_active_features(packed)
    coefficients = np.linalg.lstsq(
        gram + ridge * (features.T @ features), moments, rcond=1e-10
    )[0]
    return LanguageIdentifier(
        languages, hasher, columns, features @ coefficients.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language, and ``score``, its regression output scaled to [0, 1].

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` and 0,
    as does every text if the training set was empty. Each row is classified independently.
    See :mod:`tillstar.llm` for other edge cases.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    hasher = model.spectrum
    get_model_params = cache_per_worker(
        docs.sparkSession, tuple, (model.columns, model.weights)
    )

    def predict(texts: pa.Array) -> dict:
        raw_scores = _project_texts(texts, hasher, *get_model_params())
        undetermined_scores = np.where(
            np.diff(flatten_bytes(texts)[1]) == 0, np.inf, -np.inf
        )
        raw_scores = np.column_stack((raw_scores, undetermined_scores))
        max_scores = raw_scores.max(axis=1)
        scores = np.where(
            np.isfinite(max_scores), np.clip((max_scores + 1) / 2, 0, 1), 0
        )
        return {"lang_pred": labels.take(raw_scores.argmax(axis=1)), "score": scores}

    text = _lower_bytes(when(_has_letter(), col("text")).otherwise(""))
    return with_batch_columns(docs, predict, "lang_pred string, score double", text)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _lower_bytes(text: Column) -> Column:
    return lower(text).cast("binary")


def _select_landmarks(
    sample: DataFrame, n_per_language: int, hasher: NgramHasher
) -> np.ndarray:
    """Return bit-packed n-gram presence vectors for the first sampled texts of each language."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [
                row.tobytes()
                for present in hasher.presence(batch["text"])
                for row in np.packbits(present, axis=1)
            ]
            yield pa.record_batch(
                {"draw": batch["draw"], "bits": pa.array(bits, pa.binary())}
            )

    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    landmarks = sample.withColumn("place", row_number).filter(
        col("place") <= n_per_language
    )
    rows = sorted(
        landmarks.mapInArrow(pack_features, "draw long, bits binary").collect()
    )
    return np.array([np.frombuffer(row.bits, np.uint8) for row in rows])


def _select_active_features(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of n-grams present in any landmark, and a matrix with one unit-norm column per landmark."""
    present = np.unpackbits(packed, axis=1).view(bool)
    columns = np.flatnonzero(present.any(axis=0))
    return columns, _normalize_rows(present, columns).T


def _normalize_rows(present: np.ndarray, columns: np.ndarray) -> np.ndarray:
    norms = np.sqrt(
        [max(np.count_nonzero(row), 1) for row in present], dtype=np.float32
    )
    return present.take(columns, axis=1).astype(np.float32) / norms[:, None]


def _project_texts(
    texts: pa.Array, hasher: NgramHasher, columns: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by ``matrix``. Passing landmark features gives the kernel."""
    return np.vstack(
        [
            matrix[:0],
            *(
                _normalize_rows(present, columns) @ matrix
                for present in hasher.presence(texts)
            ),
        ]
    )
