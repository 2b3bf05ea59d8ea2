"""Aggregate base measures over one or more grouping sets.

To count distinct orders, lines are pre-aggregated per group and bitmap block of order ids. This spreads
a skewed store or month over all tasks, and only one row per group and task reaches the final aggregation.
Order counts are never summed from finer groups, because an order can span several of them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstar.functions.bit_sets import block_and_bit
from tillstar.model.measures import ORDER_BIT, BASE_MEASURES, counts_orders
from tillstar.operators.staging import union_all
from tillstar.sources.scratch import stored

# Maps the label of each summary level to its grouping attributes.
Levels = Mapping[str | int, Sequence[str]]

LEVEL = "level"
ORDER_BLOCK = "_order_block"

_ROWS_PER_TASK = 500_000


def order_bitmap_columns(lines: DataFrame) -> dict[str, Column]:
    """Return the bitmap block and bit columns needed to count distinct orders."""
    block, bit = block_and_bit(col("order_id"), lines.schema["order_id"].dataType)
    return {ORDER_BLOCK: block, ORDER_BIT: bit}


def bitmap_grouping_keys(base_measures: Sequence[str]) -> list[str]:
    """Return the extra grouping keys for :func:`partial_aggregates`: the bitmap block, if orders are counted."""
    return [ORDER_BLOCK] if any(map(counts_orders, base_measures)) else []


def aggregate_measures(
    lines: DataFrame,
    base_measures: Sequence[str],
    levels: Levels,
    also: DataFrame | None = None,
) -> DataFrame:
    """Aggregate lines that already have the grouping attributes. ``also`` holds groups to return even if empty."""
    attributes = grouping_attributes(levels)
    df = lines.withColumns(order_bitmap_columns(lines))
    df = df.withColumns(
        {
            column: expr
            for name in base_measures
            for column, expr in _per_line_columns(name).items()
        }
    )
    bitmap_keys = bitmap_grouping_keys(base_measures)
    merge_exprs = _merge_expressions(base_measures)
    # If the finest grain is requested anyway, coarser sums are cheaper to roll up from it. Order counts are
    # not, because a shuffle would scatter the bitmap blocks that are co-located in the scan.
    if (
        not bitmap_keys
        and len(levels) > 2
        and set(attributes) in map(set, levels.values())
    ):
        df = df.groupBy(*attributes).agg(*merge_exprs)
    return _finalize_aggregates(
        group_by_level(df, levels, merge_exprs, bitmap_keys),
        base_measures,
        levels,
        also,
    )


def partial_aggregates(base_measures: Sequence[str]) -> list[Column]:
    """Return expressions that aggregate lines into mergeable partial results for the base measures."""
    return [
        _merge_expression(name, expr).alias(column)
        for name in base_measures
        for column, expr in _per_line_columns(name).items()
    ]


def merge_partial_aggregates(
    partials: DataFrame,
    base_measures: Sequence[str],
    levels: Levels,
    also: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`aggregate_measures`, for :func:`partial_aggregates` grouped by at least :func:`bitmap_grouping_keys`."""
    if len(levels) > 1 or bitmap_grouping_keys(base_measures):
        partials = group_by_level(
            partials,
            levels,
            _merge_expressions(base_measures),
            bitmap_grouping_keys(base_measures),
        )
    return _finalize_aggregates(partials, base_measures, levels, also)


def representative_orders(
    lines: DataFrame, columns: Sequence[str], line_count: int
) -> DataFrame:
    """Return the value combinations of one ``order_id`` per signature, with the signature's order count in ``alike``.

    An order's signature is the set of distinct combinations of ``columns`` on its lines. Orders with the
    same signature contribute equally to any grouping by those columns. Signatures are identified by two
    order-independent 64-bit hashes, so even a huge order is never collected into one row. Its lines are
    first deduplicated per input partition, and the number of partitions scales with ``line_count``.
    """
    hash_inputs = [expr for column in columns for expr in (isnull(column), column)]
    order_window = Window.partitionBy("order_id")
    hashes = {
        f"_{seed}": bit_xor(xxhash64(lit(seed), *hash_inputs)).over(order_window)
        for seed in (0, 1)
    }
    df = lines.dropna(subset="order_id").select(
        "order_id", *columns, spark_partition_id().alias("_reader")
    )
    df = (
        _repartition_by_row_count(df, line_count, "order_id", "_reader")
        .distinct()
        .drop("_reader")
    )
    signatures = (
        _repartition_by_row_count(df, line_count, "order_id")
        .distinct()
        .withColumns(hashes)
    )
    representatives = signatures.groupBy(*hashes, *columns).agg(
        F.min("order_id"), count("*")
    )
    return stored(representatives.drop(*hashes).toDF(*columns, "order_id", "alike"))


def count_orders_by_level(df: DataFrame, levels: Levels) -> DataFrame:
    """Count distinct ``orders`` per level from :func:`representative_orders`, exploding each order within one task."""
    masked_attributes = {
        name: when(
            col(LEVEL).isin([label for label in levels if name in levels[label]]),
            col(name),
        )
        for name in grouping_attributes(levels)
    }
    exploded = _repartition_by_row_count(
        df, df.count() * len(levels), "order_id"
    ).withColumn(LEVEL, explode(lit(list(levels))))
    order_groups = (
        exploded.withColumns(masked_attributes)
        .groupBy("order_id", LEVEL, *masked_attributes)
        .agg(F.max("alike").alias("orders"))
    )
    return reaggregate_by_level(order_groups, levels, [F.sum("orders").alias("orders")])


def _repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition to bound the rows per task, for high-cardinality aggregations that hold nearly all their input."""
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
        ),
        *keys,
    )


def grouping_attributes(levels: Levels) -> list[str]:
    """Return the distinct grouping attributes of all levels, in order of first use."""
    return list(
        dict.fromkeys(
            attribute for grouping in levels.values() for attribute in grouping
        )
    )


def group_by_level(
    df: DataFrame,
    levels: Levels,
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each level's attributes plus the ``within`` columns, and add a ``level`` column."""
    columns = [*within, *grouping_attributes(levels)]
    if len(levels) == 1:
        return (
            df.groupBy(*columns)
            .agg(*aggregates)
            .withColumn(LEVEL, lit(next(iter(levels))))
        )
    if len(set(map(frozenset, levels.values()))) < len(levels):
        raise ValueError("Two levels group by the same attributes")
    labels = []
    for label, grouping in levels.items():
        grouping_bits = "".join(
            "0" if column in (*within, *grouping) else "1" for column in columns
        )
        labels.append(when(grouping_id() == int(grouping_bits, 2), label))
    grouped = df.groupingSets(
        [[*within, *grouping] for grouping in levels.values()], *columns
    )
    return grouped.agg(coalesce(*labels).alias(LEVEL), *aggregates)


def reaggregate_by_level(
    df: DataFrame, levels: Levels, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate the result of :func:`group_by_level` to one row per level and group."""
    if len(levels) == 1:
        return group_by_level(df, levels, aggregates)
    return df.groupBy(LEVEL, *grouping_attributes(levels)).agg(*aggregates)


def _partial_column_names(name: str) -> list[str]:
    return [f"_{name}_{part}" for part in BASE_MEASURES[name].parts]


def _per_line_columns(name: str) -> dict[str, Column]:
    return dict(
        zip(_partial_column_names(name), BASE_MEASURES[name].per_line(), strict=True)
    )


def _merge_expression(name: str, part: Column | str) -> Column:
    return bit_or(part) if counts_orders(name) else F.sum(part)


def _merge_expressions(base_measures: Sequence[str]) -> list[Column]:
    return [
        _merge_expression(name, column).alias(column)
        for name in base_measures
        for column in _partial_column_names(name)
    ]


def _finalize_aggregates(
    partials: DataFrame,
    base_measures: Sequence[str],
    levels: Levels,
    also: DataFrame | None,
) -> DataFrame:
    totals = [
        BASE_MEASURES[name].total(*_partial_column_names(name)).alias(name)
        for name in base_measures
    ]
    return reaggregate_by_level(
        partials if also is None else union_all([partials, also]), levels, totals
    )
