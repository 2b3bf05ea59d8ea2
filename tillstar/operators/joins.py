"""Join helpers that guard against accidental fan-out.

None of them uses a broadcast hint. Spark broadcasts a side whose size is under
``spark.sql.autoBroadcastJoinThreshold``. Above that it shuffles, and adaptive query execution splits
skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from tillstar.errors import IntegrityError
from tillstar.operators.staging import union_all

_MAX_REPORTED_KEYS = 5


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate ``key`` as JSON, with its ``table`` and its row count in ``copies``.

    Each table must contain only its key columns. Keys containing a null never match, so they are ignored.
    """
    return union_all(
        keys_df.dropna()
        .groupBy(*keys_df.columns)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .select(
            lit(name).alias("table"),
            to_json(struct(*keys_df.columns)).alias("key"),
            "copies",
        )
        for name, keys_df in tables.items()
    )


def require_unique_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` listing the first few duplicates if :func:`repeated_keys` finds any."""
    if (
        duplicates := repeated_keys(tables)
        .orderBy("table", "key")
        .take(_MAX_REPORTED_KEYS)
    ):
        raise IntegrityError(
            "Keys are repeated: "
            + "; ".join(f"{row.table} {row.key}" for row in duplicates)
        )


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, preserving the row count. Raise ``IntegrityError`` naming duplicate join keys in ``lookup_df``."""
    require_unique_keys({"lookup": lookup_df.select(*keys)})
    return df.join(lookup_df, list(keys), "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames with the same grain and disjoint value columns, in a single shuffle."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_all(dfs)
    return unioned.groupBy(*keys).agg(
        *[
            F.max(column).alias(column)
            for column in unioned.columns
            if column not in keys
        ]
    )
