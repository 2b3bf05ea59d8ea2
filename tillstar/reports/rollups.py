"""Rollups over the date, product and location hierarchies, and the slicer cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, when

from tillstar.functions.ratios import safe_divide
from tillstar.model.star import Star
from tillstar.model.summary import cube, cube_levels, rollup
from tillstar.model.tallying import LEVEL, count_orders_by_level, representative_orders
from tillstar.operators.joins import full_outer_join_all
from tillstar.sources.scratch import checkpoint_dataframe


def rollup_by_date(star: Star) -> DataFrame:
    """Roll up sales by year, quarter, month and day, including the grand total."""
    hierarchy = {
        "year": "sales_year",
        "quarter": "sales_quarter",
        "month": "month_number",
        "day": "day_number",
    }
    measures = ["revenue", "profit", "units", "orders", "aov", "margin"]
    rollup_df = rollup(star, measures, hierarchy)
    return rollup_df.toDF(
        LEVEL, "cal_year", "cal_quarter", "cal_month", "day_of_month", *measures
    )


def rollup_by_product(star: Star) -> DataFrame:
    """Roll up sales by category, product and size, with each group's share of its parent's revenue."""
    hierarchy = {"category": "category", "product": "product", "size": "product_size"}
    rollup_df = checkpoint_dataframe(
        rollup(
            star, ["revenue", "profit", "units", "orders", "average_price"], hierarchy
        )
    )
    depth = array_position(lit(list(hierarchy)), col(LEVEL)).cast("int")
    path = array(*hierarchy.values())
    parents_df = rollup_df.select(
        F.slice(path, 1, depth).alias("parent"), col("revenue").alias("parent_revenue")
    )
    return (
        rollup_df.withColumn("parent", when(depth > 0, F.slice(path, 1, depth - 1)))
        .join(parents_df, "parent", "left")
        .select(
            *rollup_df.columns,
            when(depth > 0, safe_divide("revenue", "parent_revenue")).alias(
                "parent_share"
            )
        )
    )


def rollup_by_location(star: Star) -> DataFrame:
    """Roll up sales by region, province and city."""
    hierarchy = {"region": "region", "province": "province", "city": "city"}
    return rollup(
        star, ["stores", "orders", "revenue", "profit", "aov", "margin"], hierarchy
    )


def build_slicer_cube(star: Star) -> DataFrame:
    """Pre-aggregate measures for every combination of four slicers so dashboards avoid fact table scans."""
    slicers = ["city", "category", "payment_method", "customer_type"]
    totals_df = cube(star, ["lines", "units", "revenue", "profit"], slicers)
    representative_orders_df = representative_orders(
        star.lines(*slicers), slicers, star.fact.count()
    )
    order_counts_df = count_orders_by_level(
        representative_orders_df, cube_levels(slicers)
    )
    return full_outer_join_all([totals_df, order_counts_df], [LEVEL, *slicers]).select(
        col(LEVEL).cast("bigint").alias("rolled_up"),
        *slicers,
        "lines",
        "orders",
        "units",
        "revenue",
        "profit"
    )
