"""Exact percentiles of groups too large to sort in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when


def exact_percentiles(
    value_counts: DataFrame,
    by: Sequence[str],
    value_column: str,
    percents: Sequence[int],
    bucket_width: int,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, in columns named ``p50`` and so on.

    ``value_counts`` has one row with a ``count`` per group and distinct value, and is read twice. Values
    are bucketed by ``bucket_width``. Cumulative bucket counts identify the buckets that contain a
    percentile, and only those are sorted, each independently.
    """
    bucketed = value_counts.withColumn(
        "_band", floor(col(value_column).cast("double") / bucket_width)
    )
    bucket_keys = [*by, "_band"]
    group_window = Window.partitionBy(*by)
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("count").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(group_window.orderBy("_band")))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .filter(
            reduce(
                or_,
                [
                    _contains_percentile(percent, "_rows", "_through")
                    for percent in percents
                ],
            )
        )
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_column)
    )
    ranked = bucketed.join(target_buckets, bucket_keys).withColumn(
        "_position", col("_through") - col("_rows") + bucket_running_count
    )
    percentiles = [
        F.max(
            when(_contains_percentile(percent, "count", "_position"), col(value_column))
        ).alias(f"p{percent}")
        for percent in percents
    ]
    return ranked.groupBy(*by).agg(*percentiles)


def _contains_percentile(
    percent: int, count_column: str, cumulative_column: str
) -> Column:
    """Return whether the percentile falls in the ``count_column`` rows ending at position ``cumulative_column``."""
    scaled_rank = col("_total") * percent
    return ((col(cumulative_column) - col(count_column)) * 100 < scaled_rank) & (
        scaled_rank <= col(cumulative_column) * 100
    )
