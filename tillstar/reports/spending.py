"""Customer spending by segment, discount and order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillstar.functions.money import sum_money
from tillstar.functions.ratios import ratio
from tillstar.model.star import Star
from tillstar.model.summary import summarize
from tillstar.operators.percentiles import exact_percentiles
from tillstar.operators.ranking import with_group_aggregates
from tillstar.sources.scratch import checkpoint_dataframe

# Order values are whole cents, so a bucket of this width holds at most 10,000 distinct values.
_ORDER_VALUE_BUCKET_WIDTH = 100


def compare_segments(star: Star) -> DataFrame:
    """Return purchasing measures and the top category by revenue for each customer type."""
    measures = [
        "orders",
        "revenue",
        "aov",
        "average_spend",
        "purchase_frequency",
        "margin",
        "discounted_share",
    ]
    top_categories_df = (
        summarize(star, ["revenue"], ["customer_type", "category"])
        .dropna(subset=["category"])
        .groupBy("customer_type")
        .agg(
            F.min(struct(-col("revenue"), "category"))["category"].alias("top_category")
        )
    )
    return summarize(star, measures, ["customer_type"]).join(
        top_categories_df, "customer_type", "left"
    )


def summarize_sales_by_discount(star: Star) -> DataFrame:
    """Aggregate sales and profit by category and discount, with the lift in units per line over undiscounted sales."""
    measures = ["lines", "units", "revenue", "profit", "loss_lines", "margin"]
    sales_df = checkpoint_dataframe(summarize(star, measures, ["category", "discount"]))
    units_per_line = ratio("units", "lines")
    baseline = F.max(when(col("discount") == 0, units_per_line))
    with_baseline_df = with_group_aggregates(
        sales_df, ["category"], {"undiscounted": baseline}
    )
    return with_baseline_df.select(
        *sales_df.columns, ratio(units_per_line, "undiscounted").alias("unit_lift")
    )


def compute_order_value_percentiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Compute each store's exact order value percentiles and mean. Catering orders skew the mean."""
    order_values_df = (
        star.lines()
        .groupBy("store_id", "order_id")
        .agg(sum_money("revenue").alias("value"))
    )
    value_counts_df = checkpoint_dataframe(
        order_values_df.groupBy("store_id", "value").count()
    )
    stores_df = value_counts_df.groupBy("store_id").agg(
        F.sum("count").alias("orders"),
        ratio(F.sum(col("value") * col("count")), F.sum("count")).alias("aov"),
        F.max("value").alias("largest"),
    )
    percentiles_df = exact_percentiles(
        value_counts_df, ["store_id"], "value", percentiles, _ORDER_VALUE_BUCKET_WIDTH
    )
    return stores_df.join(percentiles_df, "store_id").select(
        "store_id", "orders", "aov", *percentiles_df.columns[1:], "largest"
    )
