"""Named queries that read the archived files of a data folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.findings import report_findings
from tillstar.schema import CELL_COLUMNS, DEFAULT_SHEET
from tillstar.sources.fact_csv import load_fact_files
from tillstar.sources.files import decode_restored_path, read_files
from tillstar.sources.scratch import new_folder
from tillstar.sources.tables import read_table, restore_archive, spread
from tillstar.sources.workbooks import validate_structure, scan_sheets

log = logging.getLogger(__name__)


def check_workbook_structure(
    spark: SparkSession, data_dir: str, sheet_name: str = DEFAULT_SHEET
) -> DataFrame:
    """Check that each workbook is readable and has the sheet, the required headers and at least one data row."""
    return validate_structure(
        spread(read_table(spark, data_dir, "workbooks"), "source_file"), sheet_name
    )


def scan_workbooks(
    spark: SparkSession, data_dir: str, sheet_name: str = DEFAULT_SHEET
) -> DataFrame:
    """Return the raw rows of all valid workbooks, with source file, row number and date and time cell kinds."""
    scan = scan_sheets(
        read_files(spark, restore_archive(spark, data_dir, "workbooks")), sheet_name
    )
    report_findings(log, "SkippedWorkbooks", scan.skipped)
    return scan.rows.select(
        decode_restored_path(col("source_file")).alias("source_file"),
        "source_row",
        "order_id",
        col("order_date.kind").alias("date_kind"),
        col("order_date.cell").alias("order_date"),
        col("order_time.kind").alias("time_kind"),
        col("order_time.cell").alias("order_time"),
        *CELL_COLUMNS[CELL_COLUMNS.index("order_hour") :],
    )


def load_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported fact files as typed rows, skipping corrupt files entirely."""
    loaded = load_fact_files(
        spark,
        restore_archive(spark, data_dir, "fact_exports"),
        new_folder(spark, "fact"),
    )
    return loaded.read("FactSales").withColumn(
        "source_file", decode_restored_path(col("source_file"))
    )
