"""Audit null markers such as N/A in workbooks and the impact of reading them as null."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    when,
)

from tillstar.functions.money import coalesce_zero
from tillstar.quality.cells import cell_text
from tillstar.quality.cleaning import RULES
from tillstar.quality.screening import screen_sheets
from tillstar.quality.validation import SAMPLE_ROWS
from tillstar.schema import CELL_COLUMNS, DEFAULT_SHEET, ROW_KEY_COLUMNS
from tillstar.sources.scratch import stored
from tillstar.sources.workbooks import scan_sheets

# Strings that common spreadsheet and DataFrame tools treat as missing values.
DEFAULT_NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def audit_null_markers(
    files: DataFrame,
    markers: Collection[str] = DEFAULT_NULL_MARKERS,
    sheet_name: str = DEFAULT_SHEET,
) -> DataFrame:
    """Count exactly matching ``cells`` per workbook, column and marker, and list the first five row numbers.

    A workbook is ``newly_rejected`` if it currently loads but would fail with those cells read as null,
    losing all of its rows and revenue. Run this before configuring ``null_values`` for the load.
    """
    scan = scan_sheets(files, sheet_name)
    keys = ["source_file", "column_name", "marker"]
    text_columns = [
        cell_text(col(name), scan.rows.schema[name].dataType).alias(name)
        for name in CELL_COLUMNS
    ]
    cells_df = scan.rows.select(*ROW_KEY_COLUMNS, *text_columns).unpivot(
        ROW_KEY_COLUMNS, CELL_COLUMNS, "column_name", "marker"
    )
    matches_df = stored(cells_df.filter(col("marker").isin(list(markers))))

    samples_df = (
        matches_df.withColumn(
            "nth", row_number().over(Window.partitionBy(*keys).orderBy("source_row"))
        )
        .filter(col("nth") <= SAMPLE_ROWS)
        .groupBy(*keys)
        .agg(
            array_join(
                sort_array(collect_list("source_row")).cast("array<string>"), ", "
            ).alias("sample_rows")
        )
    )
    summary_df = (
        matches_df.groupBy(*keys).agg(count("*").alias("cells")).join(samples_df, keys)
    )
    is_newly_rejected = (col("status") == "loaded") & col("column_name").isin(*RULES)
    ledger_df = screen_sheets(scan).ledger.select(
        "source_file", "status", "loaded_rows", "revenue"
    )
    return summary_df.join(ledger_df, "source_file").select(
        *summary_df.columns,
        is_newly_rejected.alias("newly_rejected"),
        when(is_newly_rejected, col("loaded_rows")).otherwise(0).alias("lost_rows"),
        coalesce_zero(when(is_newly_rejected, col("revenue"))).alias("lost_revenue"),
    )
