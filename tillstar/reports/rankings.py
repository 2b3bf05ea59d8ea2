"""Store, product and location rankings, and the gaps between ranks.

Order lines with no matching dimension member are not ranked.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from tillstar.functions.calendar import month_label
from tillstar.functions.ratios import ratio, safe_divide
from tillstar.model.star import Star
from tillstar.model.summary import summarize, summarize_levels
from tillstar.model.tallying import LEVEL
from tillstar.operators.ranking import top_with_ties, with_row_number
from tillstar.schema import MONEY_TOTAL
from tillstar.sources.scratch import checkpoint_dataframe

# Assign the first class whose threshold exceeds the cumulative revenue share of the store's higher-ranked products.
ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
KEY_INSIGHT_ATTRIBUTES = (
    "category",
    "store",
    "region",
    "customer_type",
    "weekday",
    "time_band",
)


def _revenue_by_member(star: Star, attributes: Sequence[str]) -> DataFrame:
    revenue_df = summarize_levels(
        star, ["revenue"], {attribute: [attribute] for attribute in attributes}
    )
    return revenue_df.select(
        LEVEL, coalesce(*attributes).alias("member"), "revenue"
    ).dropna(subset=["member"])


def lead_over_next(
    star: Star, attributes: Sequence[str] = ("store", "category")
) -> DataFrame:
    """Rank each attribute's members by revenue, with the gap to the next-ranked member."""
    ranked_df = with_row_number(
        _revenue_by_member(star, attributes), [desc("revenue"), "member"], by=[LEVEL]
    )
    next_ranked_df = ranked_df.select(
        LEVEL,
        (col("place") - 1).alias("place"),
        col("member").alias("next_member"),
        col("revenue").alias("next_revenue"),
    )
    return ranked_df.join(next_ranked_df, [LEVEL, "place"], "left").select(
        LEVEL,
        "member",
        "place",
        "revenue",
        "next_member",
        (col("revenue") - col("next_revenue")).cast(MONEY_TOTAL).alias("lead_amount"),
        ratio("revenue", "next_revenue").alias("lead_ratio"),
    )


def get_revenue_leaders(
    star: Star, attributes: Sequence[str] = KEY_INSIGHT_ATTRIBUTES
) -> DataFrame:
    """Return each attribute's top member by revenue, with its revenue share and ratio to the runner-up."""
    levels = {"total": []} | {attribute: [attribute] for attribute in attributes}
    members_df = checkpoint_dataframe(
        summarize_levels(star, ["revenue"], levels).withColumn(
            "leader", coalesce(*attributes)
        )
    )
    total_revenue = members_df.filter(col(LEVEL) == "total").select("revenue").scalar()
    rank_window = Window.partitionBy(LEVEL).orderBy(desc("revenue"), "leader")
    top_two_df = (
        members_df.dropna(subset=["leader"])
        .withColumn("nth", row_number().over(rank_window))
        .filter("nth <= 2")
    )
    runner_up = {
        "runner_up": lead("leader").over(rank_window),
        "next_revenue": lead("revenue").over(rank_window),
    }
    return (
        top_two_df.withColumns(runner_up)
        .filter("nth = 1")
        .select(
            col(LEVEL).alias("topic"),
            "leader",
            "revenue",
            safe_divide("revenue", total_revenue).alias("revenue_share"),
            "runner_up",
            ratio("revenue", "next_revenue").alias("lead_ratio"),
        )
    )


def rank_monthly_best_sellers(star: Star, top_n: int = 10) -> DataFrame:
    """Return each month's top products by units, with their previous month's rank among all products."""
    monthly_df = summarize(
        star, ["units", "revenue"], ["month_index", "product"]
    ).dropna(subset=["product"])
    ranked_df = with_row_number(
        monthly_df, [desc("units"), desc("revenue"), "product"], by=["month_index"]
    )
    month = col("month_index")
    previous_df = ranked_df.select(
        (month + 1).alias("month_index"),
        "product",
        col("place").alias("previous_place"),
    )
    return (
        ranked_df.filter(col("place") <= top_n)
        .join(previous_df, ["month_index", "product"], "left")
        .select(
            month_label(month).alias("sales_month"),
            "place",
            "product",
            "units",
            "revenue",
            "previous_place",
        )
    )


def get_top_products_by_store(star: Star, top_n: int = 3) -> DataFrame:
    """Return each store's top products by revenue, including ties, with their share of store revenue."""
    sales_df = summarize(star, ["revenue"], ["store_id", "product"]).dropna(
        subset=["product"]
    )
    # Each window partition has one row per product name, regardless of sales volume.
    store_revenue = F.sum("revenue").over(Window.partitionBy("store_id"))
    shares_df = sales_df.withColumn(
        "store_share", safe_divide("revenue", store_revenue)
    )
    top_products_df = top_with_ties(
        shares_df, "revenue", top_n, by=["store_id"], name="revenue_rank"
    )
    return top_products_df.select(
        "store_id", "product", "revenue", "revenue_rank", "store_share"
    )


def rank_products_by_revenue_and_profit(star: Star) -> DataFrame:
    """Rank products by revenue and by profit. A large ``rank_gap`` indicates high revenue but low profit."""
    products_df = summarize(star, ["revenue", "profit", "margin"], ["product"]).dropna(
        subset=["product"]
    )
    # The product catalog is small enough to rank in a single partition.
    ranks = {
        f"{name}_rank": F.rank().over(Window.orderBy(desc(name)))
        for name in ("revenue", "profit")
    }
    ranked_df = products_df.withColumns(
        {name: rank.cast("bigint") for name, rank in ranks.items()}
    )
    return ranked_df.withColumn("rank_gap", col("profit_rank") - col("revenue_rank"))


def get_best_and_worst_locations(star: Star) -> DataFrame:
    """Return the regions, provinces and cities with the highest and lowest revenue, including ties."""
    standing = col("standing")
    revenue = col("revenue")
    scored_df = (
        _revenue_by_member(star, ["region", "province", "city"])
        .withColumn("standing", explode(lit(["best", "worst"])))
        .withColumn("score", when(standing == "best", revenue).otherwise(-revenue))
    )
    return top_with_ties(scored_df, "score", by=[LEVEL, "standing"]).select(
        LEVEL, standing, "member", revenue
    )


def classify_products_abc(
    star: Star,
    thresholds: Mapping[str, Decimal] = ABC_THRESHOLDS,
    default_class: str = "C",
) -> DataFrame:
    """Assign ABC classes to each store's products by cumulative revenue share."""
    sales_df = summarize(star, ["revenue"], ["store_id", "product_id"]).filter(
        col("revenue") > 0
    )
    # Each window partition has one row per product, regardless of sales volume.
    rank_window = Window.partitionBy("store_id").orderBy(desc("revenue"), "product_id")
    cumulative_df = sales_df.withColumns(
        {
            "place": row_number().over(rank_window).cast("bigint"),
            "so_far": F.sum("revenue")
            .over(rank_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast(MONEY_TOTAL),
            "whole": F.sum("revenue")
            .over(Window.partitionBy("store_id"))
            .cast(MONEY_TOTAL),
        }
    )
    preceding_revenue = col("so_far") - col("revenue")
    classes = [
        when(preceding_revenue < col("whole") * lit(share), name)
        for name, share in thresholds.items()
    ]
    return cumulative_df.select(
        *sales_df.columns,
        "place",
        ratio("so_far", "whole").alias("cumulative_share"),
        coalesce(*classes, lit(default_class)).alias("abc_class"),
    )
