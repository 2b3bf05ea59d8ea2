"""Validate delivered workbooks, accepting or rejecting each file as a whole."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillstar.functions.money import sum_money
from tillstar.operators.staging import union_all
from tillstar.quality.cleaning import filter_valid_rows, validate_rows
from tillstar.quality.free_form import with_recovered_cells
from tillstar.quality.validation import validate_files
from tillstar.schema import DEFAULT_SHEET, MONEY_TOTAL
from tillstar.sources.scratch import stored
from tillstar.sources.workbooks import WorkbookScan, scan_sheets


@dataclass(frozen=True)
class ScreeningResult:
    """Validation results: ``ledger`` has one row per workbook, and ``lines`` has the accepted files' cleaned rows."""

    ledger: DataFrame
    lines: DataFrame
    rejected_files: int
    loaded_rows: int
    repaired_hours: int

    @property
    def rejected(self) -> DataFrame:
        """Rejected workbooks, each with its first failure and up to five sample row numbers."""
        failure_columns = (
            "status",
            "headings",
            "failed_rule",
            "failed_rows",
            "sample_rows",
        )
        return self.ledger.filter(col("status") != "loaded").select(
            "source_file", *failure_columns
        )

    def ledger_of(self, delivered_df: DataFrame) -> DataFrame:
        """Return the ledger plus any delivered files it lacks, which are zero-byte files and marked unreadable."""
        zero = lit(0).cast("bigint")
        empty_files_df = delivered_df.join(self.ledger, "source_file", "left_anti")
        defaults = {
            "status": lit("unreadable"),
            "loaded_rows": zero,
            "repaired_hours": zero,
        }
        return union_all([self.ledger, empty_files_df.withColumns(defaults)])


def screen_workbooks(
    files: DataFrame,
    sheet_name: str = DEFAULT_SHEET,
    free_form: bool = False,
    null_values: Collection[str] = (),
) -> ScreeningResult:
    """Accept workbooks that have a valid structure and no invalid rows.

    The ledger's ``status`` is ``loaded``, ``invalid_rows``, or a structural error code. Cells
    that match one of the ``null_values`` are read as null.
    """
    return screen_sheets(scan_sheets(files, sheet_name, null_values), free_form)


def screen_sheets(scan: WorkbookScan, free_form: bool = False) -> ScreeningResult:
    """Validate workbooks that have already been scanned. See :func:`screen_workbooks`."""
    validated_df = stored(
        validate_rows(with_recovered_cells(scan.rows) if free_form else scan.rows)
    )
    file_results_df = validate_files(
        validated_df, revenue=sum_money("revenue"), repaired=count_if("hour_repaired")
    )
    passed = col("passed")
    observation = Observation()
    ledger_df = scan.structure.join(file_results_df, "source_file", "left").select(
        "source_file",
        when(passed, "loaded")
        .when(~passed, "invalid_rows")
        .otherwise(col("status"))
        .alias("status"),
        "headings",
        "failed_rule",
        "failed_rows",
        "sample_rows",
        when(passed, col("row_count")).otherwise(0).alias("loaded_rows"),
        when(passed, col("repaired")).otherwise(0).alias("repaired_hours"),
        when(passed, col("revenue")).cast(MONEY_TOTAL).alias("revenue"),
    )
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("loaded_rows", "repaired_hours")
    ]
    ledger_df = stored(
        ledger_df.observe(
            observation,
            count_if(col("status") != "loaded").alias("rejected_files"),
            *sum_exprs
        )
    )
    invalid_files_df = ledger_df.filter(col("status") == "invalid_rows")
    return ScreeningResult(
        ledger_df,
        filter_valid_rows(validated_df).join(
            invalid_files_df, "source_file", "left_anti"
        ),
        **observation.get
    )
