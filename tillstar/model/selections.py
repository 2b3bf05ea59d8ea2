"""Evaluate a table of saved slicer selections in one batch, avoiding a scan per selection.

Lines are never compared with selections directly. Each selection is assigned an index, and each date
and selected key gets a bitmask of the selections it matches. The bitwise AND of a line's bitmasks
gives its matching selections, so five lookups evaluate up to 64 selections at a time.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillstar.concurrency import run_concurrently
from tillstar.functions.bit_sets import block_and_bit, explode_members
from tillstar.functions.calendar import month_index
from tillstar.functions.money import sum_money, sum_totals
from tillstar.model.measures import (
    SEGMENT_ATTRIBUTE,
    SEGMENT_MEASURES,
    TOP_STORE_MEASURES,
    counts_orders,
    required_base_measures,
    with_ratios,
)
from tillstar.model.star import Star
from tillstar.model.tallying import (
    LEVEL,
    ORDER_BLOCK,
    merge_partial_aggregates,
    group_by_level,
    order_bitmap_columns,
    partial_aggregates,
)
from tillstar.operators.joins import full_outer_join_all
from tillstar.operators.ranking import number_rows, top_with_ties, with_group_aggregates
from tillstar.operators.staging import union_all
from tillstar.sources.scratch import (
    checkpoint_dataframe,
    stored,
    materialize_partitions,
)

# Maps each slicer's attribute to the selections column that lists its selected values.
SLICERS = {
    "store": "stores",
    "city": "cities",
    "category": "categories",
    "payment_method": "payment_methods",
    "customer_type": "customer_types",
}
# The fact columns that determine whether a line matches those slicers.
_SLICERS_BY_FACT_COLUMN = {
    "store_id": ("store", "city"),
    "product_id": ("category",),
    "payment_method": ("payment_method",),
    "customer_type": ("customer_type",),
}

# Per block of selections: bitmasks of those that match a line, with and without the customer type filter.
_BLOCK = "_block"
_TAKEN_BY = "_taken_by"
_TAKEN_IN_ANY_SEGMENT = "_taken_in_any_segment"
_SELECTION_INDEX = "_selection"
_BY_SELECTION = {"selection": [_SELECTION_INDEX]}


def summarize_selections(
    star: Star, selections: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute measures for every selection, even those matching no lines. A null list or date applies no filter.

    New and returning revenue override the slicer with their own customer type filter. With
    "Returning" selected, the new share is therefore new revenue / returning revenue rather than 0.
    """
    if set(measures) & set(TOP_STORE_MEASURES):
        raise ValueError("A selection can have several top stores; use top_stores")
    base_measures = required_base_measures(measures)
    order_measures = [name for name in base_measures if counts_orders(name)]
    segment_measures = [name for name in base_measures if name in SEGMENT_MEASURES]
    additive_measures = [
        name
        for name in base_measures
        if name not in (*order_measures, *segment_measures)
    ] or ["lines"]

    indexed_selections, lines = _with_selection_bitmasks(star, selections)
    all_selections = indexed_selections.select(_SELECTION_INDEX)
    grain = [_BLOCK, _TAKEN_BY, *([_TAKEN_IN_ANY_SEGMENT] if segment_measures else [])]
    if "stores" in measures:
        grain.append("store_id")
    # Pre-aggregate lines with the same bitmask in one pass, before exploding to one row per selection.
    grains = {"sums": grain} | (
        {"orders": [_BLOCK, _TAKEN_BY, ORDER_BLOCK]} if order_measures else {}
    )
    partial_exprs = partial_aggregates(
        [*additive_measures, *segment_measures, *order_measures]
    )
    partials = stored(
        group_by_level(
            lines.withColumns(order_bitmap_columns(lines)), grains, partial_exprs
        )
    )
    partial_sums, order_bitmaps = (
        partials.filter(col(LEVEL) == name).drop(LEVEL) for name in ("sums", "orders")
    )

    results = [
        indexed_selections,
        merge_partial_aggregates(
            _explode_selections(partial_sums),
            additive_measures,
            _BY_SELECTION,
            also=all_selections,
        ),
    ]
    if segment_measures:
        results.append(
            merge_partial_aggregates(
                _explode_selections(partial_sums, _TAKEN_IN_ANY_SEGMENT),
                segment_measures,
                _BY_SELECTION,
            )
        )
    if order_measures:
        results.append(
            merge_partial_aggregates(
                _explode_selections(order_bitmaps),
                order_measures,
                _BY_SELECTION,
                also=all_selections,
            )
        )
    if "stores" in measures:
        by_selection = union_all(
            [_explode_selections(partial_sums), all_selections]
        ).groupBy(_SELECTION_INDEX)
        results.append(by_selection.agg(count_distinct("store_id").alias("stores")))
    return with_ratios(
        full_outer_join_all(results, [_SELECTION_INDEX]), measures
    ).select("selection_id", *measures)


def top_stores(star: Star, selections: DataFrame) -> DataFrame:
    """Return the top store names by revenue for each selection, including ties, with their combined sales."""
    indexed_selections, lines = _with_selection_bitmasks(star, selections)
    partial_sums = lines.groupBy(_BLOCK, _TAKEN_BY, "store_id").agg(
        sum_money("revenue").alias("revenue")
    )
    with_store_names = partial_sums.join(star.stores, "store_id")
    store_revenue = (
        _explode_selections(with_store_names)
        .groupBy(_SELECTION_INDEX, "store")
        .agg(sum_totals("revenue").alias("revenue"))
    )
    top_ranked = top_with_ties(store_revenue, "revenue", by=[_SELECTION_INDEX]).join(
        indexed_selections, _SELECTION_INDEX
    )
    return with_group_aggregates(
        checkpoint_dataframe(top_ranked.select("selection_id", "store", "revenue")),
        ["selection_id"],
        {"tied_stores": count("*"), "top_store_sales": sum_totals("revenue")},
    )


def _explode_selections(df: DataFrame, mask_column: str = _TAKEN_BY) -> DataFrame:
    return explode_members(df, _BLOCK, mask_column, _SELECTION_INDEX)


def _with_selection_bitmasks(
    star: Star, selections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the index of each selection, and the lines with bitmasks of their matching selections."""
    spark = selections.sparkSession
    indexed_selections, order_dates = run_concurrently(
        spark,
        lambda: number_rows(selections, _SELECTION_INDEX, start=0),
        lambda: checkpoint_dataframe(star.fact.select("order_date").distinct()),
    )
    block, bit = block_and_bit(col(_SELECTION_INDEX))
    indexed_selections = indexed_selections.withColumns({_BLOCK: block, "bit": bit})
    date_masks, key_masks = run_concurrently(
        spark,
        lambda: stored(_bitmasks_by_date(indexed_selections, order_dates)),
        lambda: materialize_partitions(
            _bitmasks_by_key(indexed_selections, star),
            "fact_column",
            _SLICERS_BY_FACT_COLUMN,
        ),
    )

    lines = star.lines().join(date_masks, "order_date")
    for column, attributes in _SLICERS_BY_FACT_COLUMN.items():
        mask_lookup = key_masks[column].select(
            _BLOCK, col("key").alias(column), *[f"_ticks_{name}" for name in attributes]
        )
        lines = lines.join(mask_lookup, [_BLOCK, column], "left")
    slicer_masks = {
        name: coalesce(f"_ticks_{name}", lit(0)).bitwiseOR(col(f"_ignores_{name}"))
        for name in SLICERS
    }
    segment_mask = slicer_masks.pop(SEGMENT_ATTRIBUTE)
    any_segment_mask = reduce(
        lambda acc, mask: acc.bitwiseAND(mask),
        slicer_masks.values(),
        col("_covers_date"),
    )
    mask_columns = {
        _TAKEN_BY: any_segment_mask.bitwiseAND(segment_mask),
        _TAKEN_IN_ANY_SEGMENT: any_segment_mask,
    }
    return indexed_selections.select(
        _SELECTION_INDEX, "selection_id"
    ), lines.withColumns(mask_columns)


def _selection_bitmask(condition: Column) -> Column:
    return bit_or(when(condition, col("bit")).otherwise(0))


def _bitmasks_by_date(selections: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Build bitmasks of the selections that cover each order date and, per slicer, the subset that leave it unset."""
    min_date, max_date = (
        order_dates.agg(agg_func("order_date")).scalar() for agg_func in (F.min, F.max)
    )
    start, end = col("date_from"), col("date_to")
    months = when(start <= end, sequence(month_index(start), month_index(end)))
    return (
        selections.withColumns(
            {"date_from": greatest(start, min_date), "date_to": least(end, max_date)}
        )
        .withColumn("month", explode(months))
        .join(
            order_dates,
            [
                col("month") == month_index("order_date"),
                col("order_date").between(start, end),
            ],
        )
        .groupBy(_BLOCK, "order_date")
        .agg(
            bit_or("bit").alias("_covers_date"),
            *[
                _selection_bitmask(col(column).isNull()).alias(f"_ignores_{attribute}")
                for attribute, column in SLICERS.items()
            ],
        )
    )


def _bitmasks_by_key(selections: DataFrame, star: Star) -> DataFrame:
    """Build per-slicer bitmasks of the selections that include each ``key`` of each ``fact_column``."""
    value_lists = selections.select(
        _BLOCK,
        "bit",
        *[col(column).alias(attribute) for attribute, column in SLICERS.items()],
    )
    selected_values = value_lists.unpivot(
        [_BLOCK, "bit"], list(SLICERS), "attribute", "list"
    ).withColumn("value", explode("list"))
    members = union_all(
        table.unpivot(
            col(key).alias("key"),
            list(_SLICERS_BY_FACT_COLUMN[key]),
            "attribute",
            "value",
        )
        for key, table in (("store_id", star.stores), ("product_id", star.products))
    )
    attribute = col("attribute")
    fact_column = coalesce(
        *[
            when(attribute.isin(*slicers), column)
            for column, slicers in _SLICERS_BY_FACT_COLUMN.items()
        ]
    )
    key = when(attribute == fact_column, col("value")).otherwise(col("key"))
    return (
        selected_values.groupBy(_BLOCK, "attribute", "value")
        .agg(bit_or("bit").alias("bit"))
        .join(members, ["attribute", "value"], "left")
        .groupBy(_BLOCK, fact_column.alias("fact_column"), key.alias("key"))
        .agg(
            *[
                _selection_bitmask(attribute == name).alias(f"_ticks_{name}")
                for name in SLICERS
            ]
        )
    )
