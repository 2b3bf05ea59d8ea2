"""Detect case variants and typos that would be loaded as separate stores or products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
)

from tillstar.functions.text import trim_text
from tillstar.operators.components import connected_components
from tillstar.operators.joins import join_null_safe
from tillstar.operators.ranking import with_group_aggregates
from tillstar.operators.staging import union_all
from tillstar.operators.typos import edit_patterns, single_edit_edges
from tillstar.schema import TEXT_COLUMNS
from tillstar.sources.scratch import checkpoint_dataframe


def find_case_collisions(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Find spellings within a column that differ only by case, reporting the most frequent as ``preferred``."""
    spellings_df = with_group_aggregates(
        _count_spellings(raw_df, columns),
        ["column_name", "folded"],
        {"preferred": _most_frequent_spelling(), "variants": count("*")},
    )
    return spellings_df.filter(col("variants") > 1).drop("variants")


def cluster_spellings(raw_df: DataFrame, column: str = "product") -> DataFrame:
    """Cluster case variants and single-edit typos transitively, using the most frequent spelling as ``canonical``."""
    spellings_df = _count_spellings(raw_df, [column])
    nodes_df = _with_node_ids(spellings_df.select("folded").distinct())
    clusters_df = checkpoint_dataframe(
        spellings_df.join(nodes_df, "folded")
        .join(
            connected_components(single_edit_edges(nodes_df, "node", "folded")),
            "node",
            "left",
        )
        .select("spelling", "row_count", coalesce("component", "node").alias("group"))
    )
    return with_group_aggregates(
        clusters_df,
        ["group"],
        {"canonical": _most_frequent_spelling(), "group_size": count("*")},
    ).drop("group")


def suggest_matches(
    lines_df: DataFrame,
    dimension_df: DataFrame,
    id_column: str,
    natural_key: Sequence[str],
) -> DataFrame:
    """Return each natural key missing from the dimension, with its line count and a fuzzy-matched ``suggested_id``.

    Matching is case-insensitive, and the first key column may also differ by one edit. ``edits`` is 0 or 1,
    or null if there is no suggestion. Ties are broken by the lowest id.
    """
    name_column, *context_columns = natural_key
    unmatched_df = (
        lines_df.groupBy(*natural_key)
        .agg(count("*").alias("lines"))
        .join(dimension_df, list(natural_key), "left_anti")
    )
    lowercase_columns = {
        "folded": lower(name_column),
        "context": array(*map(lower, context_columns)),
    }
    members_df = _with_node_ids(
        union_all([unmatched_df, dimension_df]).withColumns(lowercase_columns)
    )

    exact_keys_df = members_df.select(
        "node", "folded", lit(0).cast("bigint").alias("edits")
    )
    fuzzy_keys_df = edit_patterns(members_df, "node", "folded").withColumn(
        "edits", lit(1)
    )
    match_keys_df = union_all([exact_keys_df, fuzzy_keys_df]).join(
        members_df.select("node", "context", id_column), "node"
    )
    join_keys = ["context", "edits", "folded", "before", "after"]
    is_unmatched = col(id_column).isNull()
    candidates_df = (
        match_keys_df.filter(~is_unmatched)
        .groupBy(*join_keys)
        .agg(F.min(id_column).alias("suggested_id"))
    )
    best_matches_df = (
        join_null_safe(
            match_keys_df.filter(is_unmatched), candidates_df, join_keys, "inner"
        )
        .groupBy("node")
        .agg(F.min(struct("edits", "suggested_id")).alias("best"))
    )
    suggestions_df = members_df.filter(is_unmatched).join(
        best_matches_df, "node", "left"
    )
    return suggestions_df.select(
        *natural_key, "lines", "best.suggested_id", "best.edits"
    )


def _count_spellings(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    raw_counts_df = (
        raw_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return checkpoint_dataframe(
        raw_counts_df.withColumn("spelling", trim_text(col("value")))
        .groupBy("column_name", "spelling")
        .agg(lower("spelling").alias("folded"), F.sum("count").alias("row_count"))
    ).filter(col("spelling").isNotNull())


def _most_frequent_spelling() -> Column:
    return F.min(struct(-col("row_count"), "spelling"))["spelling"]


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Assign each row a compact ``node`` id. Checkpointing keeps the ids stable across task retries."""
    return checkpoint_dataframe(df.withColumn("node", monotonically_increasing_id()))
