"""Corpus fluency scoring with the language model and its word-count baseline, in two passes over the text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillstar.llm.batches import cache_per_worker, split_words, with_batch_columns
from tillstar.llm.frames import (
    DOCUMENT_KEY,
    key_columns,
    disable_broadcast,
    materialize,
)
from tillstar.llm.language_model import (
    SubwordTokenizer,
    score_with_language_model,
    train_language_model,
)
from tillstar.llm.tables import read_piece_model
from tillstar.llm.word_counts import (
    LOOKUP_FIELDS,
    compute_base_scores,
    common_word_lookup,
    count_words,
)


def compute_fluency_scores(
    docs: DataFrame, held_out: Column, model_path: str | None = None
) -> DataFrame:
    """Fit both models on the rows that are not ``held_out``, and score every row with each.

    Returns each row's ``doc_id`` and ``held_out`` (null becomes false), the ``train_tokens`` count, and the
    results of :func:`~tillstar.llm.word_counts.score_by_word_counts` and :func:`score_with_language_model`, with the
    same edge-case handling. The first pass counts words. The second materializes the features both models need.
    """
    docs = docs.select(
        "doc_id", "text", *key_columns(), held_out.eqNullSafe(True).alias("held_out")
    )
    word_counts = count_words(docs.filter("NOT held_out"))
    lookup_words = common_word_lookup(word_counts)
    get_tokenizer = cache_per_worker(
        docs.sparkSession, SubwordTokenizer, read_piece_model(model_path)
    )

    def extract_features(texts: pa.Array) -> dict:
        words = split_words(texts)
        return lookup_words(words) | {"subwords": get_tokenizer().packed(words)}

    features_df = materialize(
        with_batch_columns(
            docs, extract_features, f"{LOOKUP_FIELDS}, subwords binary"
        ).drop("text")
    )
    model = train_language_model(
        features_df.filter("NOT held_out"), "subwords", model_path
    )
    baseline_df = disable_broadcast(compute_base_scores(features_df, word_counts))
    scored_df = score_with_language_model(features_df, model, "subwords").join(
        baseline_df, DOCUMENT_KEY, "left"
    )
    token_count_cols = (
        "n_tokens",
        "n_known",
        lit(word_counts.n_tokens).cast("long").alias("train_tokens"),
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        *token_count_cols,
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )
