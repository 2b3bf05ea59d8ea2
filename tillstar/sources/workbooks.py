"""Read the sales sheet of many workbooks into one raw table.

A workbook is a zip file, so it is not splittable. Each is decoded in small batches by the task that
reads it. The format limits a sheet to 1,048,576 rows, which bounds the size of that task.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    rint,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.functions.dates import SERIAL_EPOCH, date_from_serial, format_date
from tillstar.functions.numbers import finite
from tillstar.functions.text import trim_text
from tillstar.functions.times import SECONDS_PER_DAY, format_time
from tillstar.operators.staging import with_pushdown_barrier
from tillstar.schema import CELL_COLUMNS, DEFAULT_SHEET, ROW_KEY_COLUMNS, SHEET_HEADINGS
from tillstar.sources.scratch import stored
from tillstar.sources.xlsx import DECODED_SCHEMA, decode_workbooks

_FIRST_DATA_ROW = 2
_TYPED_COLUMNS = ("order_date", "order_time")
_MILLIS_PER_DAY = 1_000 * SECONDS_PER_DAY
_DAYS_TO_1904 = (date(1904, 1, 1) - SERIAL_EPOCH).days


@dataclass(frozen=True)
class WorkbookScan:
    """``structure`` holds one validation result per file, and ``rows`` the raw rows of the valid files."""

    structure: DataFrame
    rows: DataFrame

    @property
    def skipped(self) -> DataFrame:
        """The files that failed validation, with the reason for each."""
        return self.structure.where(col("status") != "ok").drop("data_rows")


def validate_structure(files: DataFrame, sheet_name: str = DEFAULT_SHEET) -> DataFrame:
    """Check that each file is readable and has the sheet, the required headers and at least one data row.

    ``status`` is the first match among unreadable, missing_sheet, duplicate_columns,
    missing_columns, no_rows and ok. ``headings`` lists the duplicate or missing headers.
    """
    return _validate_sheets(_decode_workbooks(files, sheet_name, with_rows=False)).drop(
        "places", "counts_from_1904"
    )


def scan_sheets(
    files: DataFrame, sheet_name: str = DEFAULT_SHEET, null_values: Collection[str] = ()
) -> WorkbookScan:
    """Read the required columns of every structurally valid workbook, by header. Cell values are not validated.

    Only empty and error cells are null by default, since "N/A" can be a real size. Add others with ``null_values``.
    """
    decoded = stored(_decode_workbooks(files, sheet_name, with_rows=True))
    sheets = stored(_validate_sheets(decoded.where(col("source_row").isNull())))
    rows = (
        decoded.where(col("source_row").isNotNull())
        .select(
            "source_file",
            col("source_row").alias("stored_row"),
            "previous_row",
            "cells",
            "kinds",
        )
        .join(sheets.where(col("status") == "ok"), "source_file")
        .transform(_fill_missing_rows)
        .transform(_select_required_cells, null_values)
    )
    for column in _TYPED_COLUMNS:
        rows = _with_typed_cell(with_pushdown_barrier(rows), column)
    return WorkbookScan(
        sheets.drop("places", "counts_from_1904"),
        rows.select(*ROW_KEY_COLUMNS, *CELL_COLUMNS),
    )


def _decode_workbooks(files: DataFrame, sheet_name: str, with_rows: bool) -> DataFrame:
    decode = partial(decode_workbooks, sheet_name, with_rows)
    return files.select("source_file", "file_bytes").mapInArrow(
        decode, from_arrow_schema(DECODED_SCHEMA)
    )


def _validate_sheets(trailer_rows: DataFrame) -> DataFrame:
    headers = transform("cells", trim_text).alias("found")
    sheets = trailer_rows.select(
        "source_file", "problem", "last_row", "counts_from_1904", headers
    )
    required = lit(list(SHEET_HEADINGS))
    found = col("found")
    repeated_headers = F.filter(
        found, lambda header, index: array_position(found, header) <= index
    )
    duplicates = col("doubled")
    missing = col("missing")
    status = col("status")
    validation_status = (
        when(size(duplicates) > 0, "duplicate_columns")
        .when(size(missing) > 0, "missing_columns")
        .when(col("last_row") < _FIRST_DATA_ROW, "no_rows")
        .otherwise("ok")
    )
    invalid_headers = when(status == "duplicate_columns", duplicates).when(
        status == "missing_columns", missing
    )
    return (
        sheets.withColumn("doubled", array_sort(array_distinct(repeated_headers)))
        .withColumn("missing", array_except(required, found))
        .withColumn("status", coalesce("problem", validation_status))
        .select(
            "source_file",
            status,
            array_join(invalid_headers, ",").alias("headings"),
            when(status == "ok", col("last_row") - 1).alias("data_rows"),
            transform(
                required, lambda header: array_position(found, header).cast("int")
            ).alias("places"),
            "counts_from_1904",
        )
    )


def _fill_missing_rows(rows: DataFrame) -> DataFrame:
    """Return one row per ``source_row`` up to the last non-empty row, filling gaps in the file with blank rows."""
    first = greatest(col("previous_row") + 1, lit(_FIRST_DATA_ROW))
    last = least(col("stored_row"), col("data_rows") + 1)
    exploded_df = rows.withColumn(
        "source_row", explode(when(first <= last, sequence(first, last)))
    )
    return exploded_df.withColumn(
        "cells", when(col("source_row") == col("stored_row"), col("cells"))
    )


def _select_required_cells(rows: DataFrame, null_values: Collection[str]) -> DataFrame:
    def get_by_header(array_column: str, column: str) -> Column:
        return get(array_column, get("places", CELL_COLUMNS.index(column)) - 1)

    values = {column: get_by_header("cells", column) for column in CELL_COLUMNS}
    if null_values:
        values = {
            column: when(~value.isin(*null_values), value)
            for column, value in values.items()
        }
    kinds = {
        f"{column}_kind": get_by_header("kinds", column) for column in _TYPED_COLUMNS
    }
    return rows.withColumns(values | kinds).select(
        *ROW_KEY_COLUMNS, "counts_from_1904", *values, *kinds
    )


def _with_typed_cell(rows: DataFrame, column: str) -> DataFrame:
    """Convert a column to a (kind, cell) struct, formatting dates, times and durations to the millisecond."""
    kind = col(f"{column}_kind")
    text = col(column)
    millis = col("millis")
    time_ms = pmod(millis, _MILLIS_PER_DAY)
    time_text = concat(
        format_time(floor(time_ms / 1_000)),
        lit("."),
        lpad((time_ms % 1_000).cast("string"), 3, "0"),
    )
    days = floor(millis / _MILLIS_PER_DAY) + when(
        col("counts_from_1904"), _DAYS_TO_1904
    ).otherwise(0)
    formatted = (
        when(
            kind == "datetime",
            concat(format_date(date_from_serial(days)), lit("T"), col("clock")),
        )
        .when(kind == "time", col("clock"))
        .when(kind == "duration", (millis * lit(Decimal("0.001"))).cast("string"))
        .otherwise(text)
    )
    serial = when(
        kind.isin("datetime", "time", "duration"), finite(text.try_cast("double"))
    )
    return (
        rows.withColumn("millis", rint(serial * _MILLIS_PER_DAY).try_cast("bigint"))
        .withColumn("clock", time_text)
        .withColumn(column, formatted)
        .withColumn(
            column,
            struct(when(text.isNotNull(), kind).alias("kind"), text.alias("cell")),
        )
        .drop(f"{column}_kind", "millis", "clock")
    )
