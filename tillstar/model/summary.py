"""Aggregate measures by any attributes under any filters. All reports are built on this module."""

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    when,
)

from tillstar.functions.money import sum_money, sum_totals
from tillstar.model.measures import (
    SEGMENT_ATTRIBUTE,
    SEGMENT_MEASURES,
    TOP_STORE_MEASURES,
    required_base_measures,
    with_ratios,
)
from tillstar.model.star import DATE_LABELS, Star
from tillstar.model.tallying import (
    LEVEL,
    Levels,
    merge_partial_aggregates,
    grouping_attributes,
    bitmap_grouping_keys,
    group_by_level,
    order_bitmap_columns,
    partial_aggregates,
    reaggregate_by_level,
    aggregate_measures,
)
from tillstar.operators.joins import join_null_safe, full_outer_join_all
from tillstar.operators.staging import union_all


def summarize(star: Star, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute the measures for each group of the filtered lines. Without ``by``, always return one row."""
    return summarize_levels(star, measures, {"all": by}).drop(LEVEL)


def rollup(
    star: Star, measures: Sequence[str], hierarchy: Mapping[str, str]
) -> DataFrame:
    """Compute the measures in ``total`` and at each level of ``hierarchy``, which maps level names to attributes."""
    attributes = list(hierarchy.values())
    levels = {
        name: attributes[:depth] for depth, name in enumerate(["total", *hierarchy])
    }
    return summarize_levels(star, measures, levels)


def cube(star: Star, measures: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Compute the measures for every subset of the attributes. ``level`` is a bitmask of the omitted ones."""
    return summarize_levels(star, measures, cube_levels(attributes))


def cube_levels(attributes: Sequence[str]) -> Levels:
    """Return every subset of the attributes, labelled as in :func:`cube`."""
    subsets = (
        list(compress(attributes, mask))
        for mask in product((True, False), repeat=len(attributes))
    )
    return dict(enumerate(subsets))


def summarize_levels(star: Star, measures: Sequence[str], levels: Levels) -> DataFrame:
    """Compute the measures for several grouping sets, identified by ``level``. Ungrouped attributes are null."""
    attributes = grouping_attributes(levels)
    # Group months and weekdays by number, so their names are computed once per group instead of per line.
    labels = {
        name: DATE_LABELS[name]
        for name in attributes
        if name in DATE_LABELS and name not in star.fact.columns
    }
    numeric_levels = {
        level: list(
            dict.fromkeys(
                labels[name].number if name in labels else name for name in grouping
            )
        )
        for level, grouping in levels.items()
    }
    label_columns = {
        name: label.name_of(col(label.number)) for name, label in labels.items()
    }
    return (
        _evaluate_measures(star, measures, numeric_levels)
        .withColumns(label_columns)
        .select(LEVEL, *attributes, *measures)
    )


def _evaluate_measures(
    star: Star, measures: Sequence[str], levels: Levels
) -> DataFrame:
    attributes = grouping_attributes(levels)
    base_measures = required_base_measures(measures)
    uses_segment = SEGMENT_ATTRIBUTE in (*star.filters, *attributes)
    segment_measures = [
        name for name in base_measures if uses_segment and name in SEGMENT_MEASURES
    ]
    regular_measures = [name for name in base_measures if name not in segment_measures]

    parts = [_aggregate_star(star, regular_measures or ["lines"], levels)]
    if set(measures) & set(TOP_STORE_MEASURES):
        parts.append(_count_and_rank_stores(star, levels))
    elif "stores" in measures:
        active_stores = star.per_store(attributes, [count("*")])
        parts.append(
            group_by_level(
                active_stores, levels, [count_distinct("store_id").alias("stores")]
            )
        )
    summary = full_outer_join_all(parts, [LEVEL, *attributes])
    if segment_measures:
        summary = _with_segment_measures(summary, star, segment_measures, levels)
    return with_ratios(summary, measures)


def _aggregate_star(
    star: Star, base_measures: Sequence[str], levels: Levels
) -> DataFrame:
    """Aggregate the filtered lines, pre-aggregating per store before any join to the store dimension."""
    store_attributes = set(star.store_attributes)
    grain = grouping_attributes(
        {
            label: grouping
            for label, grouping in levels.items()
            if store_attributes & set(grouping)
        }
    )
    if not grain:
        return aggregate_measures(
            star.lines(*grouping_attributes(levels)), base_measures, levels
        )
    covered_levels = {
        label: grouping
        for label, grouping in levels.items()
        if set(grouping) <= set(grain)
    }
    bitmap_star = star.with_attributes(**order_bitmap_columns(star.fact))
    parts = [
        merge_partial_aggregates(
            bitmap_star.per_store(
                [*grain, *bitmap_grouping_keys(base_measures)],
                partial_aggregates(base_measures),
            ),
            base_measures,
            covered_levels,
        )
    ]
    if remaining_levels := {
        label: grouping
        for label, grouping in levels.items()
        if label not in covered_levels
    }:
        parts.append(_aggregate_star(star, base_measures, remaining_levels))
    return union_all(parts)


def _count_and_rank_stores(star: Star, levels: Levels) -> DataFrame:
    """Compute all store measures. Revenue is ranked per store name; an unnamed id is counted but not ranked."""
    attributes = grouping_attributes(levels)
    revenue_by_id = star.per_store(
        [*attributes, "store"], [sum_money("revenue").alias("_revenue")]
    )
    revenue_by_name = group_by_level(
        revenue_by_id.withColumn("_name", col("store")),
        levels,
        [
            count_distinct("store_id").alias("stores"),
            sum_totals("_revenue").alias("_revenue"),
        ],
        within=["_name"],
    )
    score = when(col("_name").isNotNull(), col("_revenue"))
    stores_by_score = revenue_by_name.groupBy(
        LEVEL, *attributes, score.alias("_score")
    ).agg(
        F.sum("stores").alias("stores"),
        F.min("_name").alias("top_store"),
        sum_totals("_revenue").alias("top_store_sales"),
    )
    top_store_aggregates = [
        max_by(name, "_score").alias(name) for name in TOP_STORE_MEASURES
    ]
    return reaggregate_by_level(
        stores_by_score,
        levels,
        [coalesce(F.sum("stores"), lit(0)).alias("stores"), *top_store_aggregates],
    )


def _with_segment_measures(
    summary: DataFrame, star: Star, base_measures: Sequence[str], levels: Levels
) -> DataFrame:
    """Add the segment measures to each group, ignoring any filter or grouping on customer type."""
    unsegmented_star = star.sliced(**{SEGMENT_ATTRIBUTE: None})
    unsegmented_levels = {
        label: [name for name in grouping if name != SEGMENT_ATTRIBUTE]
        for label, grouping in levels.items()
    }
    segment_totals = union_all(
        _aggregate_star(unsegmented_star, base_measures, {label: grouping})
        for label, grouping in unsegmented_levels.items()
    )
    if len(unsegmented_levels) == 1 and not grouping_attributes(unsegmented_levels):
        return summary.withColumns(
            {name: segment_totals.select(name).scalar() for name in base_measures}
        )
    return join_null_safe(
        summary, segment_totals, [LEVEL, *grouping_attributes(unsegmented_levels)]
    )
