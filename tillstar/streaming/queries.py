"""Named queries that backfill a streaming job from a data folder and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.star import read_star
from tillstar.operators.staging import union_all
from tillstar.quality.screening import screen_workbooks
from tillstar.schema import ROW_KEY_COLUMNS
from tillstar.sources.files import decode_restored_path
from tillstar.sources.publication import Publication, Version
from tillstar.sources.scratch import new_folder
from tillstar.sources.tables import read_table
from tillstar.streaming import ingest, live_tables
from tillstar.streaming.replay import replay_files, replay_rows


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
) -> Version:
    output_folder = new_folder(spark, job.__name__)
    replay_rows(
        read_table(spark, data_dir, "sheet_rows"),
        "received_at",
        lambda raw_stream: job(raw_stream, output_folder),
    )
    return Publication(spark, output_folder).latest()


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed row with its destination: clean, or quarantine with its first failed rule."""
    version = _replay_feed(spark, data_dir, ingest.ingest_lines)
    value_columns = [
        "order_id",
        "order_date",
        "order_time",
        "store",
        "product",
        "quantity",
        "revenue",
    ]
    quarantine_df = version.read("Quarantine").select(
        *ROW_KEY_COLUMNS, lit("quarantine").alias("destination"), "failed_rule"
    )
    clean_df = version.read("CleanLines").select(
        *ROW_KEY_COLUMNS, lit("clean").alias("destination"), *value_columns
    )
    return union_all([quarantine_df, clean_df])


def stream_workbook_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of accepted and rejected workbooks after replaying the whole archive."""
    archive_df = read_table(spark, data_dir, "workbooks")
    output_folder = new_folder(spark, "ingest_workbooks")
    replay_files(
        archive_df,
        lambda upload_folder: ingest.ingest_workbooks(
            spark, upload_folder, output_folder
        ),
    )
    version = Publication(spark, output_folder).latest()
    # An empty archive produces no micro-batches, so there is no published ledger to read.
    ledger_df = (
        screen_workbooks(archive_df).ledger
        if archive_df.isEmpty()
        else version.read("Ledger")
    )
    source_file = decode_restored_path(col("source_file")).alias("source_file")
    return ledger_df.select(
        source_file, "status", "failed_rule", "loaded_rows", "revenue"
    )


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed lines with duplicates from resent files removed."""
    return _replay_feed(spark, data_dir, ingest.drop_resent_lines).read("DistinctLines")


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales per store, including all late-arriving lines."""
    return _replay_feed(spark, data_dir, live_tables.hourly_store_sales).read(
        "HourlySales"
    )


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order after all corrections are applied."""
    return _replay_feed(spark, data_dir, live_tables.latest_orders).read("Orders")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid row rate per arrival hour, with alerts."""
    return _replay_feed(spark, data_dir, live_tables.feed_health).read("FeedHealth")


def stream_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPI cards per region after replaying the whole fact table."""
    star = read_star(spark, data_dir, with_locations=True)
    output_folder = new_folder(spark, "region_cards")
    replay_rows(
        star.fact,
        "order_date",
        lambda fact_stream: live_tables.region_cards(fact_stream, star, output_folder),
    )
    return Publication(spark, output_folder).latest().read("RegionCards")
