"""Build and validate a star schema from cleaned order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillstar.concurrency import run_concurrently
from tillstar.errors import IntegrityError
from tillstar.model.dimensions import (
    PRODUCT,
    STORE,
    attach_surrogate_keys,
    date_dimension,
    location_dimension,
    merge_dates,
)
from tillstar.model.star import DATE_TABLE, Star
from tillstar.model.tallying import LEVEL, group_by_level
from tillstar.operators.joins import require_unique_keys
from tillstar.operators.staging import union_all
from tillstar.schema import FACT_COLUMNS
from tillstar.sources.scratch import stored

_MEMBER_LEVELS = {
    STORE.name: STORE.natural_key,
    PRODUCT.name: PRODUCT.natural_key,
    "date": ["order_date"],
}


def build_star(
    lines: DataFrame,
    city_regions: DataFrame | None = None,
    line_count: int | None = None,
) -> Star:
    """Build a star schema from cleaned lines. Pass ``line_count``, if known, as the expected fact row count.

    The lines are scanned once for the members of all dimensions, and again when the fact table is written.
    Surrogate keys depend on the full set of members, so a new store can renumber the others. Publish the
    fact and dimension tables together, and upsert into a published star schema instead of rebuilding it.
    """
    member_counts = count_members(lines)
    dates = date_dimension(members_at_level(member_counts, "date"))
    stores, products, line_count, _ = run_concurrently(
        lines.sparkSession,
        lambda: stored(STORE.number(members_at_level(member_counts, STORE.name))),
        lambda: stored(PRODUCT.number(members_at_level(member_counts, PRODUCT.name))),
        lambda: lines.count() if line_count is None else line_count,
        lambda: require_unique_keys({DATE_TABLE: dates.select("order_date")}),
    )
    fact = build_fact(lines, stores, products, line_count, member_counts)
    locations = (
        None
        if city_regions is None
        else location_dimension(stores, city_regions).orderBy("city")
    )
    return Star(fact, stores, products, dates.orderBy("order_date"), locations)


def complete_dimensions(
    star: Star, city_regions: DataFrame, daily_summary: DataFrame | None = None
) -> Star:
    """Return the star schema with a row for every fact date, the weekend flag, and a location for every store city.

    If given, ``daily_summary`` (the fact table aggregated by ``order_date``) supplies the dates, avoiding a fact scan.
    """
    locations = location_dimension(star.stores, city_regions)
    return replace(
        star,
        dates=merge_dates(
            star.dates, star.fact if daily_summary is None else daily_summary
        ),
        locations=locations,
    )


def count_members(lines: DataFrame) -> DataFrame:
    """Count ``lines`` per store, product and date, tagged by ``level``, and materialize the result."""
    return stored(group_by_level(lines, _MEMBER_LEVELS, [count("*").alias("lines")]))


def build_fact(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    line_count: int,
    member_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from cleaned lines. Raise unless it has ``line_count`` rows, all with both surrogate keys.

    Validation runs on the output of :func:`count_members`, so the lines themselves are joined only on write.
    """
    member_counts = count_members(lines) if member_counts is None else member_counts
    key_lookups = union_all(
        members_at_level(member_counts, dimension.name)
        .join(table, list(dimension.natural_key), "left")
        .select(
            lit(dimension.id_column).alias("key"),
            col(dimension.id_column).isNull().alias("unmapped"),
            "lines",
        )
        for dimension, table in ((STORE, stores), (PRODUCT, products))
    )
    counts = key_lookups.groupBy("key").agg(
        F.sum("lines"), F.sum(when(col("unmapped"), col("lines")))
    )
    keyed_lines, counts = run_concurrently(
        lines.sparkSession,
        lambda: attach_surrogate_keys(lines, stores, products),
        counts.collect,
    )
    for key, row_count, unmapped_count in counts or [(None, 0, 0)]:
        if row_count != line_count:
            raise IntegrityError(f"{line_count} lines became {row_count} fact rows")
        if unmapped_count:
            raise IntegrityError(f"{unmapped_count} fact rows have no {key}")
    return keyed_lines.select(*FACT_COLUMNS)


def members_at_level(member_counts: DataFrame, level: str) -> DataFrame:
    """Filter the output of :func:`count_members` to one level: ``store``, ``product`` or ``date``."""
    return member_counts.filter(col(LEVEL) == level).select(
        *_MEMBER_LEVELS[level], "lines"
    )
