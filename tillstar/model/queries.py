"""Named queries that build, validate and summarize the star schema in a data directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.concurrency import run_concurrently
from tillstar.findings import report_findings
from tillstar.model import dimensions, selections
from tillstar.model.dimensions import COMMON_KEY, PRODUCT, STORE
from tillstar.model.integrity import check_integrity
from tillstar.model.star import Between, Filters, read_star
from tillstar.model.summary import summarize
from tillstar.operators.staging import union_all
from tillstar.quality.cleaning import valid_lines
from tillstar.quality.spelling import suggest_matches
from tillstar.schema import ROW_KEY_COLUMNS
from tillstar.sources.scratch import stored
from tillstar.sources.tables import read_feed, read_table

log = logging.getLogger(__name__)


def build_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the feed's valid rows."""
    return STORE.build(valid_lines(read_feed(spark, data_dir)))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the feed's valid rows."""
    return PRODUCT.build(valid_lines(read_feed(spark, data_dir)))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the feed's valid rows, with a weekend flag."""
    return dimensions.date_dimension(valid_lines(read_feed(spark, data_dir)))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, mapping each store city to its province and region."""
    stores = read_table(spark, data_dir, "dim_store")
    city_regions = read_table(spark, data_dir, "city_regions")
    return dimensions.location_dimension(stores, city_regions)


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up published surrogate keys for each valid feed row. Unmatched members are saved as ``MembersWithoutKey``."""
    star = read_star(spark, data_dir)
    keyed_lines = dimensions.attach_surrogate_keys(
        valid_lines(read_feed(spark, data_dir), ROW_KEY_COLUMNS),
        star.stores,
        star.products,
    )
    keyed_lines = stored(
        keyed_lines.select(
            *ROW_KEY_COLUMNS,
            "order_id",
            "revenue",
            *star.stores.columns,
            *star.products.columns,
        )
    )
    report_findings(
        log, "MembersWithoutKey", dimensions.find_unmatched_members(keyed_lines)
    )
    is_mapped = col("store_id").isNotNull() & col("product_id").isNotNull()
    return keyed_lines.select(
        *ROW_KEY_COLUMNS,
        "order_id",
        "store_id",
        "product_id",
        is_mapped.alias("mapped"),
        "revenue",
    )


def suggest_member_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the feed's unknown stores and products against published members to find likely misspellings."""
    star = read_star(spark, data_dir)
    lines = stored(
        valid_lines(read_feed(spark, data_dir)).select(
            *STORE.natural_key, *PRODUCT.natural_key
        )
    )
    suggestions = union_all(
        dimension.in_common_form(
            suggest_matches(lines, table, dimension.id_column, dimension.natural_key)
        )
        for dimension, table in ((STORE, star.stores), (PRODUCT, star.products))
    )
    return suggestions.select(
        "dimension", *COMMON_KEY, "lines", "suggested_id", "edits"
    )


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published surrogate keys that a rebuild with the feed would change, with affected fact row counts."""
    star = read_star(spark, data_dir)
    lines = stored(
        valid_lines(read_feed(spark, data_dir)).select(
            *STORE.natural_key, *PRODUCT.natural_key
        )
    )
    drifts = run_concurrently(
        spark,
        lambda: STORE.drift(star.stores, lines, star.fact),
        lambda: PRODUCT.drift(star.products, lines, star.fact),
    )
    return union_all(drifts)


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned fact keys, and duplicate or unreferenced dimension keys."""
    return check_integrity(read_star(spark, data_dir)).findings


def star_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table for self-service analysis."""
    return read_star(spark, data_dir, with_locations=True).lines(
        *("store", "city", "province", "region"),
        *("product", "category", "product_size"),
        *(
            "cal_year",
            "cal_quarter",
            "month_name",
            "day_of_month",
            "day_name",
            "is_weekend",
        ),
    )


def measures_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report measures for each saved slicer selection."""
    totals = ["revenue", "profit", "units", "orders", "retained", "acquired", "stores"]
    ratios = ["aov", "average_price", "margin", "average_spend", "purchase_frequency"]
    saved_selections = read_table(spark, data_dir, "slicer_selections")
    return selections.summarize_selections(
        read_star(spark, data_dir), saved_selections, [*totals, *ratios]
    )


def customer_share_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new and returning customer revenue shares for each saved slicer selection."""
    measures = [
        "revenue",
        "new_revenue",
        "returning_revenue",
        "new_share",
        "returning_share",
    ]
    saved_selections = read_table(spark, data_dir, "slicer_selections")
    return selections.summarize_selections(
        read_star(spark, data_dir), saved_selections, measures
    )


def top_store_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top store and its sales for each saved slicer selection, including ties."""
    return selections.top_stores(
        read_star(spark, data_dir), read_table(spark, data_dir, "slicer_selections")
    )


def measures_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly scorecard for each store."""
    totals = ["revenue", "profit", "units", "orders", "retained", "acquired"]
    ratios = [
        "aov",
        "average_price",
        "average_spend",
        "purchase_frequency",
        "margin",
        "retention",
    ]
    shares = ["new_share", "returning_share"]
    return summarize(
        read_star(spark, data_dir),
        [*totals, *ratios, *shares],
        ["store_id", "sales_month"],
    )


def ad_hoc_summary(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("revenue", "orders", "aov", "margin", "returning_share"),
    by: Sequence[str] = ("region", "category", "cal_year", "cal_quarter"),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute ``measures`` grouped by the given attributes, after applying ``filters``.

    Defaults to quarterly sales by region and category, excluding voids.
    """
    filters = {"quantity": Between(low=1)} if filters is None else filters
    return summarize(
        read_star(spark, data_dir, with_locations=True).sliced(**filters), measures, by
    )
