"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tillstar.llm.decontamination import find_contamination
from tillstar.llm.expressions import WORD_PATTERN
from tillstar.llm.frames import materialize
from tillstar.llm.jaccard_join import group_near_duplicates
from tillstar.llm.line_chunks import remove_repeated_chunks
from tillstar.llm.pieces import encode_pieces
from tillstar.llm.quality_classifier import fit_quality_model, score_quality
from tillstar.llm.tables import quality_examples, read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the labelled ones. Keep all if there are no labels."""
    model = fit_quality_model(
        quality_examples(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return (
        score_quality(_with_original_row(docs), model)
        .filter("predicted = 1")
        .select("original.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. Null and blank texts pass through unchanged.
    """
    cleaned = remove_repeated_chunks(_with_original_row(docs))
    has_removed_lines = col("n_removed_lines") > 0
    updated_row = col("original").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = cleaned.filter(
        ~has_removed_lines | col("kept_text").rlike(WORD_PATTERN)
    )
    return remaining.select(
        inline(array(when(has_removed_lines, updated_row).otherwise(col("original"))))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. All texts without words are kept."""
    representatives = group_near_duplicates(_with_original_row(docs)).filter(
        "is_representative"
    )
    deduplicated = representatives.filter("group_size > 1").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        representatives.filter("group_size = 1")
        .union(deduplicated)
        .select("original.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept."""
    flagged = find_contamination(
        _with_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("original.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``parity`` and ``round_trips``. A null text has no tokens."""
    return encode_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original`` so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
