"""Logging and reporting of data quality findings, such as rejected files and unknown dimension members."""

import logging

from pyspark.sql import DataFrame, Row

from tillstar.sources.publication import Publication, Version
from tillstar.sources.scratch import new_folder

_MAX_LOGGED_ROWS = 200


def log_findings(
    log: logging.Logger, title: str, findings_df: DataFrame, report_location: str
) -> None:
    """Log findings in a warning, one row per line. Long lists are truncated with a pointer to ``report_location``."""
    rows = findings_df.orderBy(*findings_df.columns).take(_MAX_LOGGED_ROWS + 1)
    lines = [_format_row(row) for row in rows]
    if len(lines) > _MAX_LOGGED_ROWS:
        lines[-1] = f"and more; all are in {report_location}"
    if lines:
        log.warning("%s:\n  %s", title, "\n  ".join(lines))


def report_findings(
    log: logging.Logger, table_name: str, findings_df: DataFrame
) -> Version:
    """Write all findings to a table in a new shared directory and log them, for jobs with no published output."""
    spark = findings_df.sparkSession
    report = Publication(spark, new_folder(spark, table_name)).publish(
        {table_name: findings_df}
    )
    log_findings(log, table_name, report.read(table_name), report.root)
    return report


def _format_row(row: Row) -> str:
    return ", ".join(
        f"{name}={value!r}" for name, value in row.asDict().items() if value is not None
    )
