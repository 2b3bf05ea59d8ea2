"""Row numbers, ranks and shares of total over groups of any size.

A window function sends each group to a single task. These operators use a distributed sort instead,
so they suit groups that grow with the data, such as all stores.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillstar.functions.ratios import safe_divide
from tillstar.operators.joins import join_null_safe
from tillstar.sources.scratch import checkpoint_dataframe

# monotonically_increasing_id stores a row's number within its partition in the low 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1


def number_rows(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Assign consecutive row numbers from ``start``, preserving the current row order.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions. Only the
    partition sizes are collected to the driver.
    """
    index_columns = {
        "_partition": spark_partition_id(),
        name: monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK),
    }
    indexed = checkpoint_dataframe(df.withColumns(index_columns))
    partition_sizes = dict(indexed.groupBy("_partition").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(partition, 0)
                for partition in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_partition")]
    return indexed.withColumn(name, col(name) + offset).drop("_partition")


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, or global aggregates if ``by`` is empty. ``df`` is read more than once."""
    if not by:
        return df.withColumns(
            {name: df.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    return join_null_safe(
        df,
        df.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggregates.items()]),
        by,
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order_by``, which must break all ties."""
    numbered = number_rows(df.orderBy(*by, *order_by), name)
    if not by:
        return numbered
    with_group_start = with_group_aggregates(numbered, by, {"_first": F.min(name)})
    return with_group_start.withColumn(name, col(name) - col("_first") + 1).drop(
        "_first"
    )


def with_rank(
    df: DataFrame, measure: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's rows: 1 plus the number of rows with a greater ``measure``."""
    numbered = with_row_number(df, [desc(measure)], by, "_place")
    return with_group_aggregates(
        numbered, [*by, measure], {name: F.min("_place")}
    ).drop("_place")


def with_shares(
    df: DataFrame, shares: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of its group total, or 0 if the total is 0. ``shares`` maps output columns to measures."""
    with_totals = with_group_aggregates(
        checkpoint_dataframe(df),
        by,
        {name: F.sum(measure) for name, measure in shares.items()},
    )
    return with_totals.withColumns(
        {name: safe_divide(measure, name) for name, measure in shares.items()}
    )


def top_with_ties(
    df: DataFrame, measure: str, n: int = 1, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Return each group's top ``n`` rows, including ties. Spark applies the limit per partition before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(measure)))
    return (
        df.withColumn(name, rank)
        .filter(col(name) <= n)
        .withColumn(name, col(name).cast("bigint"))
    )


def sort_by_measure(
    df: DataFrame, measure: str, member_columns: Sequence[str], top: int | None = None
) -> DataFrame:
    """Sort by ``measure`` descending, then by ``member_columns``, and limit to ``top`` rows if given."""
    ordered = df.orderBy(
        desc(measure), *[asc_nulls_last(column) for column in member_columns]
    )
    return ordered if top is None else ordered.limit(top)


def build_leaderboard(
    df: DataFrame, measure: str, member_column: str, top: int | None = None
) -> DataFrame:
    """Like :func:`sort_by_measure`, adding each row's position as ``place``. The null member is unranked and last."""
    order_by = [col(member_column).isNull(), desc(measure), col(member_column)]
    if top is None:
        ranked = with_row_number(df, order_by)
    else:
        ranked = (
            df.orderBy(*order_by)
            .limit(top)
            .withColumn("place", row_number().over(Window.orderBy(*order_by)))
        )
    return ranked.withColumn(
        "place", when(col(member_column).isNotNull(), col("place").cast("bigint"))
    )
