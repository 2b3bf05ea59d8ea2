"""Queries that run each corpus operator on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillstar.llm.decontamination import find_contamination
from tillstar.llm.fluency import compute_fluency_scores
from tillstar.llm.frames import text_or_empty
from tillstar.llm.jaccard_join import group_near_duplicates
from tillstar.llm.language_id import fit_language_identifier, identify_languages
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.line_chunks import remove_repeated_chunks
from tillstar.llm.line_frequency import remove_frequent_lines
from tillstar.llm.pieces import encode_pieces
from tillstar.llm.quality_classifier import fit_quality_model, score_quality
from tillstar.llm.substring_dedup import remove_repeated_substrings
from tillstar.llm.tables import (
    is_classifier_holdout,
    in_fold,
    quality_examples,
    read_corpus_table,
)
from tillstar.llm.text_statistics import with_text_statistics

_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and per-source boilerplate rules."""
    stats_df = remove_frequent_lines(
        with_text_statistics(_read_documents(spark, data_dir))
    )
    n_words = col("n_words")
    failed = (n_words < _MIN_WORDS) | (
        100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    flag_cols = (failed.alias("base_failed"), (~failed & col("kept")).alias("kept"))
    return stats_df.select(
        "doc_id", *count_cols, *flag_cols, "n_removed_lines", "kept_share"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and self-attention models fitted on a 90% split."""
    return compute_fluency_scores(
        _read_documents(spark, data_dir), held_out=in_fold(0, 10)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarize the matching items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = (
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    grouped_df = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "group_size")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the two-thirds training split."""
    docs = _read_documents(spark, data_dir)
    held_out = is_classifier_holdout()
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarize the result per document."""
    deduped_df = remove_repeated_substrings(_read_documents(spark, data_dir))
    summary_cols = (
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each document is to be high quality, with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        quality_examples(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_classifier_holdout().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the ids of the matching sentences."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.select(
        "doc_id",
        _comma_separated("licenses"),
        "license_category",
        _comma_separated("sentence_ids"),
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document, checking parity with the reference library and round-trip decoding."""
    return encode_pieces(_read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", "token_ids", "parity", "round_trips"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus from each document."""
    deduped_df = remove_repeated_chunks(_read_documents(spark, data_dir))
    n_removed_bytes = octet_length(text_or_empty()) - coalesce(
        octet_length("kept_text"), lit(0)
    )
    count_cols = (
        "n_removed_chunks",
        "n_removed_lines",
        n_removed_bytes.cast("long").alias("n_removed_bytes"),
    )
    return deduped_df.select("doc_id", *count_cols, "kept_text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _comma_separated(name: str) -> Column:
    return array_join(name, ",").alias(name)
