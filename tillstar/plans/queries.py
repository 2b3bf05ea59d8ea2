"""Named queries that run a batch job on a data folder and return its published output.

Each run publishes to a new folder under ``spark.checkpoint.dir``.
"""

from dataclasses import replace
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tillstar import schema
from tillstar.concurrency import map_concurrently
from tillstar.model.build import complete_dimensions
from tillstar.model.dimensions import COMMON_KEY, PRODUCT, STORE, location_dimension
from tillstar.model.star import FACT_TABLE, Star, read_star
from tillstar.operators.staging import build_spine, union_all
from tillstar.plans import incremental, repairs
from tillstar.plans.consolidation import consolidate_history
from tillstar.plans.dashboard import EXPORT_SCHEMAS, load_star_csv, refresh_dashboard
from tillstar.plans.load import load_table, load_workbooks
from tillstar.plans.publish import current_export, publish_star, write_star_tables
from tillstar.quality.cleaning import valid_lines
from tillstar.reports.traffic import compare_city_weekend_sales
from tillstar.sources.csv_export import build_header_record
from tillstar.sources.csv_records import read_records
from tillstar.sources.files import decode_restored_path, read_files
from tillstar.sources.publication import DraftVersion, Version
from tillstar.sources.scratch import new_folder, stored
from tillstar.sources.tables import read_feed, read_table, restore_archive


def workbooks_to_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into a CSV star schema and return the fact table joined to its stores and products."""
    result = load_workbooks(
        spark,
        restore_archive(spark, data_dir, "workbooks"),
        new_folder(spark, "star-csv"),
    )
    key_columns = [*STORE.natural_key, *PRODUCT.natural_key]
    if result.version is None:
        empty_fact = spark.createDataFrame(
            [], schema.with_text_order_ids(schema.FACT_SALES)
        )
        return empty_fact.withColumns(
            dict.fromkeys(key_columns, lit(None).cast(schema.TEXT))
        )
    return Star.from_version(result.version).lines(*key_columns)


def sheet_rows_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into a star schema, quarantining invalid rows, and return the fact table."""
    return load_table(
        read_feed(spark, data_dir), new_folder(spark, "star")
    ).version.read(FACT_TABLE)


def export_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as the dashboard's CSV files and return the exact text of every record."""
    export = publish_star(
        read_star(spark, data_dir), new_folder(spark, "star-csv"), "csv"
    )
    return _read_exported_records(spark, export.root)


def refresh_dashboard_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table sizes an external reader sees at a fixed path after an export, a reload and a failed export."""
    folder = new_folder(spark, "star-csv")
    city_regions = read_table(spark, data_dir, "city_regions")
    star = read_star(spark, data_dir)
    star = replace(star, locations=location_dimension(star.stores, city_regions))

    def summarize_export(stage: str) -> DataFrame:
        records = union_all(
            [
                _read_exported_records(spark, folder),
                build_spine(spark, table_name=EXPORT_SCHEMAS),
            ]
        )
        aggregations = count("record"), coalesce(F.sum(octet_length("record")), lit(0))
        return records.groupBy("table_name").agg(*aggregations).select(lit(stage), "*")

    publish_star(star, folder, "csv")
    first = summarize_export("first")
    result = load_table(
        read_feed(spark, data_dir), folder, "csv", city_regions=city_regions
    )
    second = summarize_export("second")
    write_star_tables(
        DraftVersion(result.version), dict(islice(star.tables().items(), 2)), "csv"
    )
    return (
        first.union(second)
        .union(summarize_export("failed"))
        .toDF("stage", "table_name", "records", "record_bytes")
    )


def _read_exported_records(spark: SparkSession, export_folder: str) -> DataFrame:
    folders = current_export(spark, export_folder)
    tables = map_concurrently(
        spark, lambda folder: read_records(spark, folder).records, folders
    )
    return union_all(
        records.filter(
            col("record") != build_header_record(EXPORT_SCHEMAS[name].fieldNames())
        )
        .withColumn("table_name", lit(name))
        .select("table_name", "record")
        for name, records in tables.items()
    )


def scan_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the star schema through CSV and return every line joined to all three dimensions."""
    export = publish_star(
        read_star(spark, data_dir), new_folder(spark, "star-csv"), "csv"
    )
    star = load_star_csv(spark, export.root)
    return star.lines(*star.stores.columns, *star.products.columns, *star.dates.columns)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema, refresh all four pages from the export and return their cards as one row."""
    export = publish_star(
        read_star(spark, data_dir), new_folder(spark, "star-csv"), "csv"
    )
    regions = read_table(spark, data_dir, "city_regions")
    return refresh_dashboard(
        spark, export.root, new_folder(spark, "dashboard"), city_regions=regions
    ).read("Cards")


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dimensions with the feed's new stores and products merged in, preserving existing IDs."""
    star = read_star(spark, data_dir)
    lines = stored(
        valid_lines(read_feed(spark, data_dir)).select(
            *STORE.natural_key, *PRODUCT.natural_key
        )
    )
    merged = incremental.publish_merged_dimensions(
        lines, star.stores, star.products, new_folder(spark, "dimensions")
    )
    members = union_all(
        dimension.in_common_form(merged.read(dimension.table))
        for dimension in (STORE, PRODUCT)
    )
    return members.select("dimension", "member_id", *COMMON_KEY, "is_new")


def upsert_orders_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, upsert the feed and return the fact table with each line's origin."""
    return incremental.lines_with_origin(_publish_and_upsert_star(spark, data_dir))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, upsert the feed and return the months whose published totals changed."""
    published = publish_star(read_star(spark, data_dir), new_folder(spark, "star"))
    updated = incremental.upsert_orders(read_feed(spark, data_dir), published.root)
    return incremental.compare_versions(published, updated)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a daily summary, apply the feed to it and return it with the affected dates flagged."""
    fact = read_table(spark, data_dir, "fact_sales")
    created = incremental.create_daily_summary(fact, new_folder(spark, "daily-sales"))
    updated = incremental.update_daily_summary(
        fact, read_feed(spark, data_dir), created.root
    )
    affected_dates = updated.read("TouchedDates").withColumn("touched", lit(True))
    return (
        updated.read("DailySales")
        .join(affected_dates, "order_date", "left")
        .fillna({"touched": False})
    )


def maintain_location_and_calendar(
    spark: SparkSession, data_dir: str, cut: date = date(2021, 4, 1)
) -> DataFrame:
    """Return weekday and weekend sales per city after the initial publish and after each of two upserts."""
    city_regions = read_table(spark, data_dir, "city_regions")
    raw_feed = read_feed(spark, data_dir)
    versions = [
        publish_star(
            complete_dimensions(read_star(spark, data_dir), city_regions),
            new_folder(spark, "star"),
        )
    ]
    for batch in (
        raw_feed.filter(col("received_at") < cut),
        raw_feed.filter(col("received_at") >= cut),
    ):
        versions.append(
            incremental.upsert_orders(
                batch, versions[0].root, city_regions=city_regions
            )
        )
    return union_all(
        compare_city_weekend_sales(Star.from_version(version)).select(
            lit(stage).cast("bigint").alias("stage"), "*"
        )
        for stage, version in enumerate(versions)
    )


def recover_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, upsert the feed, retry invalid rows with inferred formats and return the outcomes."""
    return repairs.recover_quarantine(
        spark, _publish_and_upsert_star(spark, data_dir).root
    ).read("RetriedRows")


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, upsert the feed, roll back files with invalid rows and return the affected orders."""
    updated = _publish_and_upsert_star(spark, data_dir)
    return repairs.withdraw_files(spark, updated.root, updated.read("Quarantine")).read(
        "WithdrawnOrders"
    )


def consolidate_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV archives, published fact, raw feed and workbooks into one fact table, deduplicating orders."""
    workbooks = read_files(spark, restore_archive(spark, data_dir, "workbooks"))
    return consolidate_history(
        restore_archive(spark, data_dir, "fact_exports"),
        read_star(spark, data_dir),
        read_feed(spark, data_dir),
        workbooks.withColumn("source_file", decode_restored_path(col("source_file"))),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "city_regions"),
        new_folder(spark, "history"),
    ).read(FACT_TABLE)


def _publish_and_upsert_star(spark: SparkSession, data_dir: str) -> Version:
    published = publish_star(read_star(spark, data_dir), new_folder(spark, "star"))
    return incremental.upsert_orders(read_feed(spark, data_dir), published.root)
