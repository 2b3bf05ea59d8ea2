"""Full load: build and publish a star schema from workbooks or a raw sales table."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import ValidationError
from tillstar.findings import log_findings, report_findings
from tillstar.model.build import build_star
from tillstar.plans.publish import publish_star
from tillstar.plans.updating import CITY_MAP, QUARANTINE
from tillstar.quality.screening import screen_workbooks
from tillstar.quality.validation import clean_feed
from tillstar.schema import DEFAULT_SHEET
from tillstar.sources.files import read_files
from tillstar.sources.publication import Version

log = logging.getLogger(__name__)

REJECTED_WORKBOOKS = "RejectedWorkbooks"


@dataclass(frozen=True)
class LoadResult:
    """Result of a load. ``version`` is None if no star schema was published; ``rejected`` lists the invalid input."""

    version: Version | None
    rejected: DataFrame
    rows_loaded: int
    repaired_hours: int


def load_workbooks(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sheet_name: str = DEFAULT_SHEET,
    *,
    strict: bool = False,
    free_form: bool = False,
    null_values: Collection[str] = (),
    city_regions: DataFrame | None = None,
) -> LoadResult:
    """Validate and clean the workbooks in a folder, build a star schema and publish it as CSV.

    A workbook with any error is rejected entirely and listed in ``RejectedWorkbooks``; with ``strict`` it
    fails the job instead. If no star schema is published, that table is written to a new shared folder whose
    path is reported. ``free_form`` also accepts dates and times whose format has to be inferred, cells
    matching ``null_values`` are read as null, and ``city_regions`` adds the location dimension.
    """
    screening = screen_workbooks(
        read_files(spark, input_folder), sheet_name, free_form, null_values
    )
    row_count = screening.loaded_rows
    repaired_count = screening.repaired_hours
    should_fail = strict and screening.rejected_files
    if should_fail or not row_count:
        report = report_findings(log, REJECTED_WORKBOOKS, screening.rejected)
        report_message = (
            f"all {screening.rejected_files} rejections are published in {report.root}"
        )
        if should_fail:
            first_rejection = screening.rejected.orderBy("source_file").first()
            raise ValidationError(
                f"A workbook is rejected: {first_rejection.asDict()}; {report_message}"
            )
        log.warning(
            "No workbook in %s is accepted, so no star is written; %s",
            input_folder,
            report_message,
        )
        return LoadResult(None, report.read(REJECTED_WORKBOOKS), 0, 0)
    log.log(
        logging.WARNING if repaired_count else logging.INFO,
        "Loaded %d rows; %d hours repaired",
        row_count,
        repaired_count,
    )

    version = publish_star(
        build_star(screening.lines, city_regions, row_count),
        output_folder,
        "csv",
        attachments={REJECTED_WORKBOOKS: screening.rejected},
        notes={"rows_loaded": row_count, "repaired_hours": repaired_count},
    )
    log_findings(
        log,
        "Rejected workbooks",
        screening.rejected,
        f"{REJECTED_WORKBOOKS} in {version.root}",
    )
    return LoadResult(
        version, version.read(REJECTED_WORKBOOKS), row_count, repaired_count
    )


def load_table(
    raw_feed: DataFrame,
    output_folder: str,
    file_format: str = "parquet",
    *,
    strict: bool = False,
    free_form: bool = False,
    numeric_text: bool = False,
    city_regions: DataFrame | None = None,
) -> LoadResult:
    """Clean a raw sales table, build a star schema and publish it with the invalid rows in ``Quarantine``.

    Raises before writing if columns are duplicated or missing, the table is empty or, with
    ``strict``, any row is invalid. See :func:`clean_feed` for ``free_form`` and ``numeric_text``.
    ``city_regions`` adds the location dimension and is saved with the star schema for later upserts.
    """
    feed = clean_feed(raw_feed, free_form, numeric_text)
    feed.require_rows()
    if strict:
        feed.require_valid()
    row_count = feed.rows_read - feed.invalid_rows
    version = publish_star(
        build_star(feed.lines, city_regions, row_count),
        output_folder,
        file_format,
        attachments={QUARANTINE: feed.quarantine}
        | ({} if city_regions is None else {CITY_MAP: city_regions}),
        notes=feed.counts,
    )
    return LoadResult(version, version.read(QUARANTINE), row_count, feed.repaired_hours)
