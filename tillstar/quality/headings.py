"""Validate a raw table's column names before reading any rows."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstar.errors import ValidationError
from tillstar.operators.ranking import number_rows
from tillstar.schema import CELL_COLUMNS, FACT_COLUMNS, SHEET_HEADINGS

# Column names reserved for the output of cleaning and key lookups.
_RESERVED_COLUMNS = (
    *CELL_COLUMNS,
    *FACT_COLUMNS,
    "raw",
    "failed_rule",
    "broken_rules",
    "hour_repaired",
)


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename a raw sales table's columns to their canonical names, or raise if any are duplicated or missing.

    Names are trimmed and compared case-sensitively. A table must use either sheet headers (``OrderID``)
    or canonical names (``order_id``) throughout. Extra columns are kept, with underscores appended
    to any name that would be ambiguous under Spark's case-insensitive resolution.
    """
    source_columns = [name.strip() for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(source_columns).items() if count > 1
    ):
        raise ValidationError(f"Columns occur more than once: {', '.join(duplicates)}")
    identity_mapping = dict(zip(CELL_COLUMNS, CELL_COLUMNS))
    required = max(
        SHEET_HEADINGS,
        identity_mapping,
        key=lambda mapping: len(mapping.keys() & source_columns),
    )
    if missing := [name for name in required if name not in source_columns]:
        raise ValidationError(f"Columns are missing: {', '.join(missing)}")

    column_mapping = dict(required)
    used_names = set(_RESERVED_COLUMNS)
    for extra_column in (name for name in source_columns if name not in required):
        column_mapping[extra_column] = extra_column
        while column_mapping[extra_column].lower() in used_names:
            column_mapping[extra_column] += "_"
        used_names.add(column_mapping[extra_column].lower())
    return df.toDF(*[column_mapping[name] for name in source_columns])


def with_row_locator(df: DataFrame, source_name: str = "input") -> DataFrame:
    """Add the ``source_file`` and ``source_row`` columns used in error reports, if missing.

    Rows are numbered in their current order, starting at 2 to account for a header row.
    """
    if "source_row" not in df.columns:
        df = number_rows(df, "source_row", start=2)
    return (
        df
        if "source_file" in df.columns
        else df.withColumn("source_file", lit(source_name))
    )
