"""Fast, bounded-size approximations: order count sketches, approximate percentiles and order sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from tillstar.functions.calendar import month_index, month_label
from tillstar.functions.money import sum_money
from tillstar.model.star import Star

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_order_sketches(star: Star) -> DataFrame:
    """Return the exact line count and a mergeable HyperLogLog sketch of order IDs per month and category."""
    return (
        star.lines("category")
        .groupBy(month_index("order_date").alias("sales_month"), "category")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders_sketch"),
        )
        .withColumn("sales_month", month_label(col("sales_month")))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders per month and category, per month, per category and in total."""
    level = lit(["month_category", "month", "category", "total"])[
        grouping_id().cast("int")
    ]
    aggregates = sketches.cube("sales_month", "category").agg(
        level.alias("level"),
        F.sum("lines").alias("lines"),
        hll_sketch_estimate(hll_union_agg("orders_sketch")).alias("approx_orders"),
    )
    return aggregates.select(
        "level", "sales_month", "category", "lines", "approx_orders"
    )


def order_value_quantiles(
    star: Star, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate order value percentiles by each order's earliest month, and overall (null month)."""
    first_month = month_index(F.min("order_date")).alias("month")
    orders = (
        star.lines()
        .groupBy("order_id")
        .agg(first_month, sum_money("revenue").alias("value"))
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        orders.rollup("month")
        .agg(
            count("*").alias("orders"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("month", "orders", explode("values").alias("pct", "order_value"))
        .select(
            month_label(col("month")).alias("sales_month"),
            col("pct").cast("bigint"),
            "orders",
            "order_value",
        )
    )


def sample_orders(lines: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a ``fraction`` of orders, keeping all their lines. Selection depends only on the order ID and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    order_hash = shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11)
    return lines.filter(order_hash < int(fraction * 2**53))
