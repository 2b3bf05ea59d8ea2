"""Parse raw cells into typed values, converting invalid values to null.

Columns may hold text, typed values or worksheet cell structs; the parser is chosen from the schema.
Parsing validates each cell and represents times as seconds and money as cents. Formatting runs
last so that Spark can skip it for filtered rows and pruned columns.

The parsers are large expressions that take about a second to build, so they are cached.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillstar.functions import dates, times
from tillstar.functions.money import cents_to_amount, amount_to_cents, round_to_cents
from tillstar.functions.numbers import finite, to_number, whole_number
from tillstar.functions.text import trim_text
from tillstar.operators.staging import isolate_codegen
from tillstar.schema import MONEY, MONEY_COLUMNS, TEXT

Parser = Callable[[Column], Column]

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def clean_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse and format the given cell columns. Cleaning ``order_time`` also derives ``order_hour`` from it."""
    return format_cells(parse_cells(df, columns), columns)


def parse_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace cell columns with their parsed values. ``order_hour`` is parsed from the source, not derived."""
    source_types = {column: df.schema[column].dataType for column in columns}
    kind_columns = {
        _kind_column_name(column): col(column)["kind"]
        for column in columns
        if isinstance(source_types[column], StructType)
    }
    df = df.withColumns(kind_columns)
    for steps in zip_longest(
        *[_parsing_steps(column, source_types[column]) for column in columns]
    ):
        df = df.withColumns(
            {column: step for column, step in zip(columns, steps) if step is not None}
        )
    return df.drop(*kind_columns)


def format_cells(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert parsed cents to two-decimal amounts, and parsed seconds to ``HH:mm:ss`` and ``order_hour``."""
    return parsed_df.withColumns(
        {
            name: expr
            for column in columns
            for name, expr in _formatted_columns(column).items()
        }
    )


def with_numeric_cells(df: DataFrame) -> DataFrame:
    """Tag numeric dates and times in an all-text source so they parse as date serials and day fractions.

    A number in ``yyyyMMdd`` format stays text, since as a serial it would fall after year 9999.
    """
    for column in ("order_date", "order_time"):
        if df.schema[column].dataType == TEXT:
            kind = when(
                to_number(trim_text(col(column))) < dates.SERIAL_END, "number"
            ).otherwise("text")
            df = df.withColumn(
                column,
                struct(isolate_codegen(kind).alias("kind"), col(column).alias("cell")),
            )
    return df


def cell_text(value: Column, source_type: DataType) -> Column:
    """Return a raw value as a string. For a worksheet cell, return its text regardless of kind."""
    return (
        value["cell"] if isinstance(source_type, StructType) else value.cast("string")
    )


def _kind_column_name(column: str) -> str:
    return f"_{column}_kind"


@cache
def _parsing_steps(column: str, source_type: DataType) -> tuple[Column, ...]:
    """Return the parsing expressions to apply in sequence, each overwriting the column."""
    return tuple(
        isolate_codegen(parse(col(column))) for parse in _parsers(column, source_type)
    )


@cache
def _formatted_columns(column: str) -> dict[str, Column]:
    value = col(column)
    if column == "order_time":
        return {
            column: isolate_codegen(times.format_time(value)),
            "order_hour": times.hour_of_time(value),
        }
    return (
        {column: isolate_codegen(cents_to_amount(value))}
        if column in MONEY_COLUMNS
        else {}
    )


def _parsers(column: str, source_type: DataType) -> list[Parser]:
    if column == "order_id":
        return [finite] if isinstance(source_type, (FloatType, DoubleType)) else []
    if column == "order_date":
        return _date_parsers(source_type)
    if column == "order_time":
        return _time_parsers(source_type)
    if column == "order_hour":
        return _number_parsers(source_type)
    if column == "quantity":
        return [*_number_parsers(source_type), partial(whole_number, minimum=0)]
    if column in MONEY_COLUMNS:
        return _money_parsers(source_type)
    return [trim_text]


def _date_parsers(source_type: DataType) -> list[Parser]:
    if isinstance(source_type, _DATETIME_TYPES):
        return [dates.date_from_timestamp]
    if isinstance(source_type, NumericType):
        return [_as_double, dates.date_from_serial]
    if isinstance(source_type, StructType):
        return [
            _trim_cell,
            partial(dates.date_from_cell, col(_kind_column_name("order_date"))),
        ]
    return [trim_text, dates.date_from_text]


def _time_parsers(source_type: DataType) -> list[Parser]:
    if isinstance(source_type, _DATETIME_TYPES):
        return [times.time_from_timestamp]
    if isinstance(source_type, NumericType):
        return [_as_double, times.time_from_fraction]
    if isinstance(source_type, DayTimeIntervalType):
        return [
            lambda elapsed: elapsed.cast("interval second").cast("decimal(20,6)"),
            times.time_from_duration,
        ]
    if isinstance(source_type, StructType):
        return [
            _trim_cell,
            partial(times.time_from_cell, col(_kind_column_name("order_time"))),
        ]
    return [trim_text, times.time_from_text]


def _number_parsers(source_type: DataType) -> list[Parser]:
    return (
        [_as_double] if isinstance(source_type, NumericType) else [trim_text, to_number]
    )


def _money_parsers(source_type: DataType) -> list[Parser]:
    if isinstance(source_type, DecimalType) and source_type.scale <= MONEY.scale:
        return [lambda amount: amount_to_cents(amount.try_cast(MONEY))]
    return [*_number_parsers(source_type), round_to_cents]


def _as_double(number: Column) -> Column:
    return number.cast("double")


def _trim_cell(cell: Column) -> Column:
    return trim_text(cell["cell"])
