"""Profile a raw feed: column statistics, grain, hour mismatches and lookup join cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstar.functions.numbers import to_number
from tillstar.functions.text import trim_text
from tillstar.functions.times import hour_of_time
from tillstar.operators.staging import build_spine, union_all
from tillstar.quality.cells import cell_text, parse_cells
from tillstar.schema import CELL_COLUMNS


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Return each column's null, blank, padded, numeric and distinct value counts and its maximum length.

    Values are aggregated first, so each distinct value is trimmed and checked only once.
    """
    text_df = raw_df.select(
        [
            cell_text(col(column), raw_df.schema[column].dataType).alias(column)
            for column in columns
        ]
    )
    counts_df = (
        text_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, trimmed = col("value"), col("trimmed")
    return (
        union_all(
            [
                counts_df.withColumn("trimmed", trim_text(value)),
                build_spine(raw_df.sparkSession, column_name=columns),
            ]
        )
        .groupBy("column_name")
        .agg(
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(value.isNull()).alias("nulls"),
            _count_rows_where(value.isNotNull() & trimmed.isNull()).alias("blanks"),
            _count_rows_where(trimmed != value).alias("padded"),
            _count_rows_where(to_number(trimmed).isNotNull()).alias("numeric_values"),
            count(value).alias("distinct_values"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )


def profile_grain(raw_df: DataFrame) -> DataFrame:
    """Count orders by line count, including how many span files or stores or contain duplicate rows."""
    # Compare names by their 64-bit hashes, since min over strings would force a sort-based aggregation of the feed.
    file_hash = xxhash64("source_file")
    store = trim_text(col("store"))
    distinct_rows_df = (
        raw_df.filter(col("order_id").isNotNull())
        .groupBy(*CELL_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min(file_hash).alias("low_file"),
            F.max(file_hash).alias("high_file"),
        )
        .withColumn("store", when(store.isNotNull(), xxhash64(store)))
    )
    orders_df = distinct_rows_df.groupBy("order_id").agg(
        F.sum("copies").alias("line_count"),
        (F.min("low_file") != F.max("high_file")).alias("in_several_files"),
        (F.min("store") != F.max("store")).alias("in_several_stores"),
        (F.max("copies") > 1).alias("with_repeats"),
    )
    flag_columns = ("in_several_files", "in_several_stores", "with_repeats")
    return orders_df.groupBy("line_count").agg(
        count("*").alias("orders"),
        *[count_if(flag).alias(flag) for flag in flag_columns]
    )


def count_hour_mismatches(raw_df: DataFrame) -> DataFrame:
    """Count, per file, rows with a valid time whose source hour is missing, invalid or inconsistent with it."""
    derived_hour = hour_of_time(col("order_time"))
    source_hour = col("order_hour")
    return (
        parse_cells(raw_df, ["order_time", "order_hour"])
        .groupBy("source_file")
        .agg(
            count(derived_hour).alias("checked_rows"),
            count_if(derived_hour.isNotNull() & source_hour.isNull()).alias(
                "unusable_hours"
            ),
            count_if(derived_hour != source_hour).alias("wrong_hours"),
        )
        .withColumn("repaired_rows", col("unusable_hours") + col("wrong_hours"))
    )


def profile_lookups(raw_df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Profile a left join from the trimmed feed to each lookup table, using only join key counts.

    Each table must contain only its key columns. A lookup is ``refused`` if it has duplicate keys,
    and ``joined_rows`` gives the row count after the resulting fan-out.
    """
    key_columns = list(
        dict.fromkeys(
            column for lookup_df in lookups.values() for column in lookup_df.columns
        )
    )
    key_counts_df = (
        raw_df.groupBy(*key_columns)
        .count()
        .withColumns({column: trim_text(col(column)) for column in key_columns})
    )
    key_exprs = {
        name: [lit(name).alias("lookup"), array(*lookup_df.columns).alias("key")]
        for name, lookup_df in lookups.items()
    }
    feed_keys_df = key_counts_df.select(
        inline(array(*[struct(*exprs) for exprs in key_exprs.values()])), "count"
    )
    lookup_key_dfs = [
        lookup_df.dropna().select(*key_exprs[name], lit(1).alias("match"))
        for name, lookup_df in lookups.items()
    ]

    match_count = col("matches")
    return (
        union_all(
            [
                feed_keys_df,
                *lookup_key_dfs,
                build_spine(raw_df.sparkSession, lookup=list(lookups)),
            ]
        )
        .groupBy("lookup", "key")
        .agg(F.sum("count").alias("count"), count("match").alias("matches"))
        .groupBy("lookup")
        .agg(
            count_if(match_count > 1).alias("repeated_keys"),
            bool_or(match_count > 1).alias("refused"),
            _count_rows_where(match_count == 0).alias("unmatched_rows"),
            coalesce(F.sum(col("count") * greatest(match_count, lit(1))), lit(0)).alias(
                "joined_rows"
            ),
        )
    )
