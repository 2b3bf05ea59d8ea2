"""The four report pages, each built as one table so that its visuals share fact table scans."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, when

from tillstar.functions.ratios import safe_divide
from tillstar.model.star import Star
from tillstar.model.summary import summarize, summarize_levels
from tillstar.model.tallying import LEVEL
from tillstar.operators.ranking import with_row_number, with_rank, with_shares
from tillstar.reports.visuals import category_matrix
from tillstar.sources.scratch import checkpoint_dataframe


def _summarize_visuals(
    star: Star, measures: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Aggregate the measures overall (``cards``) and per ``member`` of each visual's attribute."""
    levels = {"cards": []} | {
        visual: [attribute] for visual, attribute in attributes.items()
    }
    member = coalesce(*attributes.values()).alias("member")
    return summarize_levels(star, measures, levels).select(
        col(LEVEL).alias("visual"), member, *measures
    )


def _share_of_total(page_df: DataFrame, measure: str, is_total_row: Column) -> Column:
    return safe_divide(measure, page_df.filter(is_total_row).select(measure).scalar())


def performance_summary(star: Star) -> DataFrame:
    """Build page 1: KPI cards, the monthly trend, and stores, categories and products ranked by revenue."""
    page_df = _summarize_visuals(
        star,
        ["revenue", "profit", "units", "orders", "margin"],
        {
            "month": "sales_month",
            "store": "store",
            "category": "category",
            "product": "product",
        },
    )
    revenue_sort_key = when(col("visual") != "month", col("revenue"))
    return with_row_number(
        checkpoint_dataframe(page_df),
        [revenue_sort_key.desc(), asc_nulls_last("member")],
        by=["visual"],
    )


def product_insights(star: Star) -> DataFrame:
    """Build page 2: product cards and the category and product matrix, with revenue shares and profit ranks."""
    matrix_df = checkpoint_dataframe(category_matrix(star))
    page_df = matrix_df.withColumn(
        "revenue_share", _share_of_total(matrix_df, "revenue", col(LEVEL) == "total")
    )
    return with_rank(page_df, "profit", "profit_rank", by=[LEVEL])


def customer_insights(star: Star) -> DataFrame:
    """Build page 3: customer cards, and customer measures by weekday, segment, month and payment method."""
    base_measures = ["revenue", "profit", "customers", "retained", "acquired"]
    page_df = _summarize_visuals(
        star,
        [*base_measures, "retention", "margin", "purchase_frequency", "average_spend"],
        {
            "weekday": "weekday",
            "segment": "customer_type",
            "month": "sales_month",
            "payment": "payment_method",
        },
    )
    return with_shares(
        page_df,
        {"revenue_share": "revenue", "customer_share": "customers"},
        by=["visual"],
    )


def store_geography(star: Star) -> DataFrame:
    """Build page 4: store cards, and regions, cities and stores with their shares and top store."""
    measures = ["stores", "revenue", "profit", "orders", "aov", "margin"]
    location_attributes = {"region": "region", "city": "city", "store": "store"}
    page_df = checkpoint_dataframe(
        _summarize_visuals(star, [*measures, "top_store"], location_attributes)
    )
    is_cards = col("visual") == "cards"
    return page_df.select(
        "visual",
        "member",
        *measures,
        _share_of_total(page_df, "revenue", is_cards).alias("revenue_share"),
        _share_of_total(page_df, "stores", is_cards).alias("store_share"),
        "top_store",
    )


def all_cards(star: Star) -> DataFrame:
    """Return the KPI cards of all four pages as a single row."""
    base_measures = ["revenue", "profit", "units", "orders", "retained", "acquired"]
    ratio_measures = [
        "margin",
        "aov",
        "average_price",
        "purchase_frequency",
        "average_spend",
    ]
    return summarize(star, [*base_measures, *ratio_measures, "stores", "top_store"])
