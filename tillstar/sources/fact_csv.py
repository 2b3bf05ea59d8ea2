"""Load archived fact files, excluding those that fail validation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.findings import log_findings
from tillstar.schema import FACT_SALES
from tillstar.sources.csv_tables import validate_csv_files
from tillstar.sources.publication import Publication, Version
from tillstar.sources.scratch import stored

log = logging.getLogger(__name__)


def read_fact_files(
    spark: SparkSession, csv_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return rows from valid files with their ``source_file``, and the rejected files with a ``reason``.

    One malformed record rejects the whole file, since a truncated or misaligned file cannot be trusted.
    """
    result = validate_csv_files(spark, csv_folder, FACT_SALES, open_once=True)
    rejected_files = stored(result.rejected)
    return result.rows.join(rejected_files, "source_file", "left_anti"), rejected_files


def load_fact_files(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> Version:
    """Publish rows from valid files as ``FactSales``, and the list of rejected files as ``RejectedFiles``."""
    valid_rows, rejected_files = read_fact_files(spark, csv_folder)
    version = Publication(spark, output_folder).publish(
        {"FactSales": valid_rows, "RejectedFiles": rejected_files}
    )
    log_findings(
        log, "Rejected files", rejected_files, f"RejectedFiles in {output_folder}"
    )
    return version
