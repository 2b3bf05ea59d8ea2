"""Backfill one star schema from all of the chain's sales sources, deduplicating orders."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, when, zeroifnull

from tillstar.concurrency import run_concurrently
from tillstar.findings import log_findings
from tillstar.model.build import complete_dimensions, count_members
from tillstar.model.dimensions import attach_surrogate_keys
from tillstar.model.integrity import check_integrity, aggregate_by_dimension_keys
from tillstar.model.star import FACT_TABLE, Star
from tillstar.model.tallying import LEVEL
from tillstar.operators.staging import build_spine, union_all
from tillstar.plans.load import REJECTED_WORKBOOKS
from tillstar.plans.publish import write_star_tables
from tillstar.plans.updating import CITY_MAP, QUARANTINE, merge_members
from tillstar.quality.screening import screen_workbooks
from tillstar.quality.validation import clean_feed
from tillstar.schema import CELL_COLUMNS, DELIVERY_COLUMNS, FACT_COLUMNS
from tillstar.session import default_settings
from tillstar.sources.fact_csv import read_fact_files
from tillstar.sources.publication import Publication, Version
from tillstar.sources.scratch import stored

log = logging.getLogger(__name__)

# Sources in ascending order of precedence.
ORIGINS = ("archive", "published", "feed", "workbook")

# With the default 4 MB file open cost, Spark would start a task and write an output file for every 32 small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def consolidate_history(
    archive_folder: str,
    star: Star,
    raw_feed: DataFrame,
    workbooks: DataFrame,
    deliveries: DataFrame,
    city_regions: DataFrame,
    output_folder: str,
) -> Version:
    """Merge archived fact files, a published star, a raw feed and workbook files into one star and publish it.

    ``deliveries`` gives the ``received_at`` time of each ``source_file`` in ``workbooks``. Each order keeps only
    the lines of its latest delivery from its highest-precedence source in :data:`ORIGINS`. Order ids are
    cast to strings, and each line records its ``origin``. New members are merged into the star's dimensions.

    Also publishes ``SourceTotals`` (lines accepted, superseded and written), ``UnknownKeys``,
    ``RejectedFiles``, ``RejectedWorkbooks`` and ``Quarantine``. A duplicate dimension key fails the run.
    """
    spark = raw_feed.sparkSession
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        (archived_lines, rejected_files), feed, screening = run_concurrently(
            spark,
            lambda: read_fact_files(spark, archive_folder),
            lambda: clean_feed(raw_feed),
            lambda: screen_workbooks(workbooks),
        )
    workbook_lines = screening.lines.join(
        deliveries.select(*DELIVERY_COLUMNS), "source_file", "left"
    )
    keyed_lines = _union_sources(
        archive=archived_lines.select(*FACT_COLUMNS),
        published=star.fact.select(*FACT_COLUMNS),
    )
    unkeyed_lines = _union_sources(
        feed=feed.lines.select(*DELIVERY_COLUMNS, *CELL_COLUMNS),
        workbook=workbook_lines,
    )

    accepted_counts = Observation()
    superseded = stored(
        _superseded_versions(union_all([keyed_lines, unkeyed_lines]), accepted_counts)
    )
    keyed_lines, unkeyed_lines = (
        lines.join(superseded, ["order_id", "version"], "left_anti")
        for lines in (keyed_lines, unkeyed_lines)
    )
    merged_dimensions = merge_members(
        unkeyed_lines, star.stores, star.products, count_members(unkeyed_lines)
    )
    stores, products = (table.drop("is_new") for table in merged_dimensions)
    lines = union_all(
        [keyed_lines, attach_surrogate_keys(unkeyed_lines, stores, products)]
    ).select(*FACT_COLUMNS, "origin")

    # Write-audit-publish: the lines are written once and validated in place. Readers see them only if the block succeeds.
    with Publication(spark, output_folder).update(from_scratch=True) as version:
        write_star_tables(version, {FACT_TABLE: lines})
        fact = version.read(FACT_TABLE)
        key_totals = stored(aggregate_by_dimension_keys(fact, dates_by=["origin"]))
        daily_totals = key_totals.filter(col(LEVEL) == "date")
        consolidated_star = complete_dimensions(
            Star(fact, stores, products, star.dates), city_regions, daily_totals
        )
        integrity = check_integrity(consolidated_star, key_totals)
        integrity.require_none("repeated")
        dimensions = {
            name: table
            for name, table in consolidated_star.tables().items()
            if name != FACT_TABLE
        }
        auxiliary_tables = {
            "SourceTotals": _source_totals(
                accepted_counts.get, superseded, daily_totals
            ),
            "UnknownKeys": integrity.findings.filter("problem = 'unmapped'"),
            "RejectedFiles": rejected_files,
            REJECTED_WORKBOOKS: screening.rejected,
            QUARANTINE: feed.quarantine.withColumn(
                "order_id", col("order_id").cast("string")
            ),
            CITY_MAP: city_regions,
        }
        run_concurrently(
            spark,
            lambda: write_star_tables(version, dimensions),
            lambda: version.replace_all(auxiliary_tables),
        )
    log_findings(
        log,
        "Lines per source",
        version.read("SourceTotals"),
        f"SourceTotals in {version.root}",
    )
    return version


def _union_sources(**sources: DataFrame) -> DataFrame:
    """Union the sources with a string ``order_id``, their ``origin``, and a ``version`` that sorts by ascending precedence."""

    def with_source_metadata(origin: str, lines: DataFrame) -> DataFrame:
        received_at, source_file = (
            col(name) if name in lines.columns else lit(None)
            for name in DELIVERY_COLUMNS
        )
        version = struct(
            lit(ORIGINS.index(origin)).alias("trust"),
            received_at.cast("timestamp_ntz").alias("received_at"),
            source_file.cast("string").alias("source_file"),
        )
        order_id = col("order_id").cast("string")
        return lines.withColumns(
            {"order_id": order_id, "origin": lit(origin), "version": version}
        )

    return union_all(
        with_source_metadata(origin, lines) for origin, lines in sources.items()
    )


def _superseded_versions(lines: DataFrame, observation: Observation) -> DataFrame:
    """Return all but the highest version of each order, with each version's line ``count``.

    ``observation`` records the total line count per origin. It is attached after the last shuffle,
    where task retries are not double-counted.
    """
    version_rank = row_number().over(
        Window.partitionBy("order_id").orderBy(desc("version"))
    )
    versions = (
        lines.groupBy("order_id", "origin", "version")
        .count()
        .withColumn("age", version_rank)
    )
    totals = [
        F.sum(when(col("origin") == origin, col("count"))).alias(origin)
        for origin in ORIGINS
    ]
    return versions.observe(observation, *totals).filter("age > 1").drop("age")


def _source_totals(
    accepted_counts: Mapping[str, int | None], superseded: DataFrame, written: DataFrame
) -> DataFrame:
    count_dfs = [
        *[
            build_spine(
                written.sparkSession,
                origin=[origin],
                accepted=[accepted_counts[origin] or 0],
            )
            for origin in ORIGINS
        ],
        superseded.select("origin", col("count").alias("superseded")),
        written.select("origin", col("lines").alias("written")),
    ]
    line_counts = union_all(count_dfs)
    return line_counts.groupBy("origin").agg(
        *[F.sum(zeroifnull(name)).alias(name) for name in line_counts.columns[1:]]
    )
