"""Helpers for building and tuning query plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, greatest, inline, lit, struct


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that each column is evaluated once. The rows are unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which
    would parse each cell many times. It does not push through a generator. A generator also blocks
    column pruning, so select the required columns first.
    """
    return df.select(inline(array(struct("*"))))


def isolate_codegen(expr: Column) -> Column:
    """Make Spark generate a separate method for ``expr``. The value is unchanged.

    Whole-stage codegen puts a stage into one method, and the JVM does not JIT-compile methods over
    8,000 bytes, which a few parsers can exceed. Subexpression elimination extracts a repeated expression.
    """
    return greatest(expr, expr)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_spine(spark: SparkSession, **column_values: Sequence) -> DataFrame:
    """Return the Cartesian product of a few fixed values, for reports that also show empty groups."""
    spine = spark.range(1, numPartitions=1)
    for name, values in column_values.items():
        spine = spine.withColumn(name, explode(lit(list(values))))
    return spine.drop("id")
