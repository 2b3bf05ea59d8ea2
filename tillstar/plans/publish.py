"""Atomic publishing of a star schema, so readers always see one complete version."""

import csv
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.concurrency import run_concurrently
from tillstar.functions.calendar import month_index, month_label
from tillstar.model.dimensions import with_weekend_flag
from tillstar.model.star import DATE_TABLE, FACT_TABLE, Star
from tillstar.schema import EXPORT_HEADINGS
from tillstar.sources.filesystem import SharedPath
from tillstar.sources.publication import DraftVersion, Publication, Version

CURRENT_EXPORT = "current.csv"


def fact_partition() -> Column:
    """Return the partition expression for the Parquet fact table: the month of ``order_date``."""
    return month_label(month_index("order_date"))


def publish_star(
    star: Star,
    folder: str,
    file_format: str = "parquet",
    attachments: Mapping[str, DataFrame] | None = None,
    notes: Mapping[str, int] | None = None,
) -> Version:
    """Write all tables of the star schema, then commit them as the folder's current version.

    ``csv`` is the format the dashboard loads: it contains only the exported columns, and ``current.csv``
    maps each table to its folder. ``parquet`` partitions the fact table by month to support
    upserts. ``attachments`` are extra tables for the same version, and ``notes`` go into its manifest.
    An interrupted run does not affect readers and is safe to retry.
    """
    with Publication(star.fact.sparkSession, folder).update(from_scratch=True) as draft:
        draft.notes.update(notes or {})
        run_concurrently(
            draft.spark,
            partial(write_star_tables, draft, star.tables(), file_format),
            partial(draft.replace_all, attachments or {}),
        )
    if file_format == "csv":
        entries = (
            f"{name},{path}\n"
            for name in star.tables()
            for path in draft.tables[name].folders.values()
        )
        SharedPath(draft.spark, f"{draft.root}/{CURRENT_EXPORT}").update_text(
            "Table,Folder\n" + "".join(entries)
        )
    return draft


def current_export(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each table in the latest complete export to its folder, using ``current.csv`` as external tools do."""
    reader = csv.DictReader(
        SharedPath(spark, f"{folder}/{CURRENT_EXPORT}").read_text().splitlines()
    )
    return {row["Table"]: f"{folder}/{row['Folder']}" for row in reader}


def write_star_tables(
    draft: DraftVersion, tables: Mapping[str, DataFrame], file_format: str = "parquet"
) -> None:
    """Write star schema tables to an uncommitted draft version."""

    def write_table(name: str) -> None:
        df = tables[name]
        if file_format != "parquet":
            draft.replace(
                name, df.select(*filter(EXPORT_HEADINGS.get, df.columns)), file_format
            )
        elif name == FACT_TABLE:
            draft.replace_partitions(name, df, fact_partition())
        else:
            draft.replace(name, with_weekend_flag(df) if name == DATE_TABLE else df)

    run_concurrently(draft.spark, *(partial(write_table, name) for name in tables))


def read_published_star(spark: SparkSession, folder: str) -> Star:
    """Read the star schema from the latest committed version in a folder."""
    return Star.from_version(Publication(spark, folder).latest())
