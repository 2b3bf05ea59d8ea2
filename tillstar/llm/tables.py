"""Readers for corpus tables and tokenizer files, and the train/holdout split."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillstar.llm.frames import materialize
from tillstar.llm.sampling import MAX_TRAINING_ROWS
from tillstar.sources.filesystem import literally

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        literally(f"{data_dir}/{name}.parquet")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def is_classifier_holdout() -> Column:
    """Return a predicate for the one third of documents held out from classifier training."""
    return in_fold(1, 3)


def quality_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return the ``text`` and ``label`` of documents that have a quality label and are not held out.

    At most ``max_rows`` labels are sampled by a hash of the id, then broadcast to avoid shuffling the text.
    """
    train_labels_df = (
        labels.filter(~is_classifier_holdout())
        .select("doc_id", col("quality").alias("label"))
        .dropna()
    )
    matched_df = train_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        max_rows
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(materialize(sampled_df)), "doc_id")
        .drop("doc_id")
    )


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model file, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    ).read_bytes()
