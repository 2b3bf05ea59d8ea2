"""Named queries that clean, validate and audit the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.findings import report_findings
from tillstar.functions.dates import format_date
from tillstar.operators.joins import repeated_keys
from tillstar.quality import (
    audits,
    cleaning,
    deliveries,
    free_form,
    null_markers,
    profiling,
    spelling,
    validation,
)
from tillstar.quality.cells import clean_cells
from tillstar.schema import MONEY_COLUMNS, ROW_KEY_COLUMNS, TEXT_COLUMNS
from tillstar.sources.files import decode_restored_path, read_files
from tillstar.sources.scratch import new_folder
from tillstar.sources.tables import read_feed, read_table, restore_archive

log = logging.getLogger(__name__)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's order date, returning null if it is invalid."""
    dates_df = clean_cells(read_table(spark, data_dir, "sheet_rows"), ["order_date"])
    return dates_df.select(
        *ROW_KEY_COLUMNS, "order_date", format_date(col("order_date")).alias("iso_date")
    )


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's order time and derive its hour, returning nulls if the time is invalid."""
    times_df = clean_cells(read_table(spark, data_dir, "sheet_rows"), ["order_time"])
    return times_df.select(*ROW_KEY_COLUMNS, "order_time", "order_hour")


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date and time, inferring the format when no accepted format matches."""
    return free_form.recover_dates_and_times(read_feed(spark, data_dir))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's quantity and monetary amounts, returning null for invalid values."""
    numeric_columns = ["quantity", *MONEY_COLUMNS]
    return clean_cells(
        read_table(spark, data_dir, "sheet_rows"), numeric_columns
    ).select(*ROW_KEY_COLUMNS, *numeric_columns)


def trim_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw row's text fields and count how many are blank."""
    trimmed_df = clean_cells(
        read_table(spark, data_dir, "sheet_rows"), TEXT_COLUMNS
    ).select(*ROW_KEY_COLUMNS, *TEXT_COLUMNS)
    return trimmed_df.withColumn(
        "blank_fields",
        sum(col(column).isNull().cast("bigint") for column in TEXT_COLUMNS),
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid rows as typed order lines."""
    return validation.clean_feed(read_feed(spark, data_dir).drop("received_at")).lines


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes validation, with its first failed rule and sample rows."""
    return validation.validate_files(cleaning.validate_rows(read_feed(spark, data_dir)))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each row-level rule across the feed."""
    return validation.count_violations(read_feed(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid rows to quarantine and list each row's rule violations."""
    quarantine = validation.quarantine_feed(
        read_feed(spark, data_dir), new_folder(spark, "quarantine")
    )
    return validation.list_violations(quarantine)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded, numeric and distinct values in each column of the feed."""
    return profiling.profile_columns(read_feed(spark, data_dir))


def profile_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines per order in the feed, counting orders that have duplicates or span files or stores."""
    return profiling.profile_grain(read_table(spark, data_dir, "sheet_rows"))


def hour_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each file whose source hour needs repair."""
    return profiling.count_hour_mismatches(read_table(spark, data_dir, "sheet_rows"))


def check_many_to_one_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's standard lookups for duplicate join keys and report each join's output row count."""
    stores_df = read_table(spark, data_dir, "dim_store")
    products_df = read_table(spark, data_dir, "dim_product")
    lookups = {
        "store": stores_df.select("store"),
        "store_city": stores_df.select("store", "city"),
        "product": products_df.select("product"),
        "product_category_size": products_df.select(
            "product", "category", "product_size"
        ),
        "city": read_table(spark, data_dir, "city_regions").select("city"),
    }
    report_findings(log, "KeysOfRefusedLookups", repeated_keys(lookups))
    return profiling.profile_lookups(read_table(spark, data_dir, "sheet_rows"), lookups)


def case_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text values that the load treats as distinct but a case-insensitive dashboard would merge."""
    return spelling.find_case_collisions(read_table(spark, data_dir, "sheet_rows"))


def product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled product names under their most frequent spelling."""
    return spelling.cluster_spellings(
        read_table(spark, data_dir, "sheet_rows"), "product"
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantined, superseded and current row counts and revenue per file."""
    return deliveries.reconcile_files(read_feed(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that exactly duplicate an earlier file's cells under a different name."""
    return deliveries.find_resent_files(read_table(spark, data_dir, "sheet_rows"))


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines conflict on date, store, payment method or customer type."""
    return audits.find_conflicting_orders(read_table(spark, data_dir, "fact_sales"))


def money_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit mismatches, refunds, voids and duplicate lines per store."""
    return audits.audit_money(read_table(spark, data_dir, "fact_sales"))


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a store reported no sales while the chain was trading."""
    return audits.find_reporting_gaps(read_table(spark, data_dir, "fact_sales"))


def null_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null markers such as N/A and flag the workbooks that would be rejected if they were read as null."""
    audit_df = null_markers.audit_null_markers(
        read_files(spark, restore_archive(spark, data_dir, "workbooks"))
    )
    return audit_df.withColumn("source_file", decode_restored_path(col("source_file")))
