"""Deduplicate and reconcile deliveries when files and orders are sent more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillstar.functions.money import coalesce_zero, sum_money
from tillstar.operators.ranking import with_group_aggregates
from tillstar.quality.cleaning import is_valid, validate_rows
from tillstar.schema import CELL_COLUMNS, DELIVERY_COLUMNS
from tillstar.sources.scratch import checkpoint_dataframe, stored

OUTCOMES = ("quarantined", "superseded", "current")


def latest_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each order, breaking ties by file name in descending order."""
    return _rank_deliveries_by_recency(lines_df).filter("age = 1").drop("age")


def superseded_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return one row for each delivery of an order that is not in :func:`latest_deliveries`."""
    return _rank_deliveries_by_recency(lines_df).filter("age > 1").drop("age")


def _rank_deliveries_by_recency(lines_df: DataFrame) -> DataFrame:
    deliveries_df = lines_df.select("order_id", *DELIVERY_COLUMNS).distinct()
    recency_window = Window.partitionBy("order_id").orderBy(
        *[desc(column) for column in DELIVERY_COLUMNS]
    )
    return deliveries_df.withColumn("age", row_number().over(recency_window))


def reconcile_files(raw_df: DataFrame) -> DataFrame:
    """Compute per-file control totals of quarantined, superseded and current rows and revenue.

    Superseded rows were replaced by a later delivery. Current rows are those an upsert of the feed
    writes to the fact table. Unparseable revenue counts as 0.
    """
    valid_order_id = when(is_valid(), col("order_id")).alias("order_id")
    orders_df = stored(
        validate_rows(raw_df, keep=DELIVERY_COLUMNS)
        .groupBy(valid_order_id, *DELIVERY_COLUMNS)
        .agg(count("*").alias("rows"), sum_money("revenue").alias("revenue"))
    )
    invalid_df = orders_df.filter(col("order_id").isNull())
    valid_df = orders_df.filter(col("order_id").isNotNull())
    current_df = latest_deliveries(valid_df).withColumn("outcome", lit("current"))
    classified_df = (
        valid_df.join(current_df, ["order_id", *DELIVERY_COLUMNS], "left")
        .fillna({"outcome": "superseded"})
        .unionByName(invalid_df.withColumn("outcome", lit("quarantined")))
    )

    def sum_for_outcome(measure: str, outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col(measure)).otherwise(0))

    return classified_df.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        *[
            sum_for_outcome("rows", outcome).alias(f"{outcome}_rows")
            for outcome in OUTCOMES
        ],
        *[
            coalesce_zero(sum_for_outcome("revenue", outcome)).alias(
                f"{outcome}_revenue"
            )
            for outcome in OUTCOMES
        ],
    )


def find_resent_files(raw_df: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier ``original_file``, with identical cell values and row numbers.

    Files are compared by row count and two sums of 64-bit row hashes. Sums are order-independent,
    so even a very large file is fingerprinted in parallel by the tasks that read it.
    """
    row_json = to_json(struct("source_row", *CELL_COLUMNS))
    hash_sums = [
        F.sum(xxhash64(lit(seed), row_json).cast("decimal(28,0)")) for seed in range(2)
    ]
    fingerprints_df = checkpoint_dataframe(
        raw_df.groupBy("source_file").agg(
            F.min("received_at").alias("received_at"),
            count("*").alias("row_count"),
            array(*hash_sums).alias("fingerprint"),
        )
    )
    earliest_file = F.min(struct(*DELIVERY_COLUMNS))["source_file"]
    return (
        with_group_aggregates(
            fingerprints_df,
            ["row_count", "fingerprint"],
            {"original_file": earliest_file},
        )
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "row_count")
    )
