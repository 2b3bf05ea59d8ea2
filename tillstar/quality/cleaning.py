"""Convert raw rows to typed order lines and apply row-level validation rules.

A rule is violated if and only if its column is null after parsing. No values are imputed or
recomputed except the hour, which is always derived from the time.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from tillstar.functions.times import hour_of_time
from tillstar.operators.staging import with_pushdown_barrier, isolate_codegen
from tillstar.quality.cells import parse_cells, format_cells
from tillstar.schema import CELL_COLUMNS, MONEY_COLUMNS, ROW_KEY_COLUMNS, TEXT_COLUMNS

# Row-level validation rules in reporting order, each named after the column it checks.
RULES = (
    "order_date",
    "order_time",
    "quantity",
    "order_id",
    *MONEY_COLUMNS,
    *TEXT_COLUMNS,
)


def valid_lines(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the cleaned valid rows, passing through the ``keep`` columns. Supports streaming DataFrames."""
    parsed_df = with_pushdown_barrier(
        parse_cells(raw_df.select(*keep, *CELL_COLUMNS), RULES)
    )
    return format_cells(parsed_df.dropna(subset=list(RULES)), RULES)


def validate_rows(
    raw_df: DataFrame,
    keep: Sequence[str] = ROW_KEY_COLUMNS,
    with_raw_cells: bool = False,
) -> DataFrame:
    """Clean every row and add its first ``failed_rule`` (null if valid) and an ``hour_repaired`` flag.

    ``keep`` lists additional columns to pass through. ``with_raw_cells`` adds the struct ``raw``,
    which holds the original cell values of each invalid row.
    """
    df = raw_df.select(*keep, *CELL_COLUMNS)
    if with_raw_cells:
        df = df.withColumn("raw", struct(*CELL_COLUMNS))
    hour = hour_of_time(col("order_time"))
    validation_columns = {
        "failed_rule": isolate_codegen(coalesce(*_rule_violation_columns())),
        "hour_repaired": hour.isNotNull() & ~hour.eqNullSafe(col("order_hour")),
    }
    validated_df = format_cells(
        with_pushdown_barrier(
            parse_cells(df, CELL_COLUMNS).withColumns(validation_columns)
        ),
        RULES,
    )
    return (
        validated_df.withColumn("raw", when(~is_valid(), col("raw")))
        if with_raw_cells
        else validated_df
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Filter :func:`validate_rows` output to valid rows and drop the validation columns."""
    return validated_df.filter(is_valid()).drop("failed_rule", "hour_repaired", "raw")


def is_valid() -> Column:
    """Return a predicate on :func:`validate_rows` output that is true for rows passing every rule."""
    return col("failed_rule").isNull()


def broken_rules() -> Column:
    """Return an array of the rules violated by a row of :func:`validate_rows` output, in rule order."""
    return array_compact(array(*_rule_violation_columns()))


def rule_order(rule: Column) -> Column:
    """Return the 1-based position of a rule in :data:`RULES`."""
    return array_position(lit(list(RULES)), rule)


def rule_name_at(position: Column) -> Column:
    """Return the rule at a 1-based position in :data:`RULES`, or null if the position is null."""
    return get(lit(list(RULES)), (position - 1).cast("int"))


@cache
def _rule_violation_columns() -> tuple[Column, ...]:
    return tuple(when(col(rule).isNull(), rule) for rule in RULES)
