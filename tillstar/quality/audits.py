"""Read-only data quality audits for issues that load validation does not check."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lead, when

from tillstar.functions.money import coalesce_zero, sum_money, sum_totals
from tillstar.operators.ranking import with_row_number
from tillstar.schema import FACT_COLUMNS
from tillstar.sources.scratch import checkpoint_dataframe, stored

# Attributes expected to have one value per order, mapped to their count columns in :func:`find_conflicting_orders`.
ORDER_ATTRIBUTES = {
    "order_date": "dates",
    "store_id": "stores",
    "payment_method": "payment_methods",
    "customer_type": "customer_types",
}


def audit_money(fact: DataFrame) -> DataFrame:
    """Summarize profit mismatches (profit != revenue - cost), refunds, voids and exact duplicate lines per store."""
    occurrences = col("count")
    profit_gap = col("profit") - col("revenue") + col("cost")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, occurrences).otherwise(0))

    return (
        fact.groupBy(*FACT_COLUMNS)
        .count()
        .groupBy("store_id")
        .agg(
            F.sum(occurrences).alias("lines"),
            count_lines_where(profit_gap != 0).alias("profit_mismatches"),
            coalesce_zero(F.sum(when(profit_gap != 0, profit_gap * occurrences))).alias(
                "profit_gap"
            ),
            count_lines_where(col("revenue") < 0).alias("refund_lines"),
            count_lines_where(col("quantity") == 0).alias("void_lines"),
            F.sum(occurrences - 1).alias("surplus_copies"),
            coalesce_zero(
                F.sum(when(occurrences > 1, col("revenue") * (occurrences - 1)))
            ).alias("surplus_revenue"),
        )
    )


def find_conflicting_orders(fact: DataFrame) -> DataFrame:
    """Return orders with multiple dates, stores, payment methods or customer types.

    These orders are counted in more than one report group, which makes order counts non-additive.
    """
    aggregations = [count("*").alias("lines"), sum_money("revenue").alias("revenue")]
    variants = stored(fact.groupBy("order_id", *ORDER_ATTRIBUTES).agg(*aggregations))
    # Multiple distinct aggregates expand their input, so filter out the consistent orders (the majority) first.
    conflicting = variants.groupBy("order_id").count().filter("count > 1")
    return (
        variants.join(conflicting, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            *[
                count_distinct(attribute).alias(name)
                for attribute, name in ORDER_ATTRIBUTES.items()
            ],
            F.sum("lines").alias("lines"),
            sum_totals("revenue").alias("revenue"),
        )
    )


def find_reporting_gaps(fact: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive trading days when a store reported no sales but others did.

    Trading days are numbered sequentially, so a gap appears as a jump in a store's day numbers and the
    missing dates never have to be generated.
    """
    store_days = checkpoint_dataframe(fact.select("store_id", "order_date").distinct())
    trading_days = with_row_number(
        store_days.select("order_date").distinct(), ["order_date"], name="day"
    )
    # Each window partition has at most one row per date, so its size is bounded by the date range.
    next_sales_day = lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = (
        store_days.join(trading_days, "order_date")
        .select(
            "store_id",
            (col("day") + 1).alias("first_missed"),
            next_sales_day.alias("resumed"),
        )
        .withColumn(
            "last_missed",
            coalesce(col("resumed") - 1, trading_days.agg(F.max("day")).scalar()),
        )
        .withColumn("missed_days", col("last_missed") - col("first_missed") + 1)
        .filter(col("missed_days") >= min_days)
    )
    return (
        gaps.join(trading_days.toDF("gap_start", "first_missed"), "first_missed")
        .join(trading_days.toDF("gap_end", "last_missed"), "last_missed")
        .select(
            "store_id",
            "gap_start",
            "gap_end",
            "missed_days",
            col("resumed").isNull().alias("ongoing"),
        )
    )
