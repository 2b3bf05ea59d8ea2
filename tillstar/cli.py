"""Command-line interface for running jobs from a shell or scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar import schema
from tillstar.catalog import get_named_queries
from tillstar.errors import PublicationError, UnknownNameError, ValidationError
from tillstar.model.integrity import check_integrity
from tillstar.model.measures import MEASURES
from tillstar.model.star import Between, Filters, Star
from tillstar.model.summary import summarize
from tillstar.plans.dashboard import refresh_dashboard
from tillstar.plans.incremental import compare_versions, upsert_orders
from tillstar.plans.load import load_table, load_workbooks
from tillstar.plans.publish import publish_star, read_published_star
from tillstar.plans.repairs import recover_quarantine, withdraw_files
from tillstar.session import build_session
from tillstar.sources.fact_csv import load_fact_files
from tillstar.sources.files import require_path
from tillstar.sources.publication import Publication
from tillstar.sources.tables import read_parquet_stream
from tillstar.streaming import ingest, live_tables

log = logging.getLogger("tillstar")

_FEED_STREAMS = {
    "lines": ingest.ingest_lines,
    "distinct-lines": ingest.drop_resent_lines,
    "hourly-sales": live_tables.hourly_store_sales,
    "latest-orders": live_tables.latest_orders,
    "feed-health": live_tables.feed_health,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job rejects its input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session()
        require_path(spark, options.input)
        options.run(spark, options)
    except (
        ValidationError,
        PublicationError,
        UnknownNameError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _load_workbooks(spark: SparkSession, options: Namespace) -> None:
    """Load a workbook or a directory of workbooks into a CSV star schema."""
    load_options = _build_load_options(spark, options) | {
        "null_values": options.null_values
    }
    result = load_workbooks(
        spark, options.input, options.output, options.sheet, **load_options
    )
    if result.version is None:
        raise ValidationError(f"No workbook in {options.input} could be loaded")


def _load_table(spark: SparkSession, options: Namespace) -> None:
    """Load a raw Parquet table into a Parquet star schema."""
    raw_df = spark.read.parquet(options.input)
    load_table(
        raw_df,
        options.output,
        numeric_text=options.numeric_text,
        **_build_load_options(spark, options),
    )


def _load_fact_csv(spark: SparkSession, options: Namespace) -> None:
    """Load a directory of exported fact CSV files, rejecting malformed files."""
    load_fact_files(spark, options.input, options.output)


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert new and corrected orders from a raw Parquet table into a Parquet star schema."""
    raw_df = spark.read.parquet(options.input)
    upsert_orders(
        raw_df,
        options.output,
        free_form=options.free_form,
        city_regions=_read_regions(spark, options),
    )


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Reprocess a Parquet star schema's quarantined rows with inferred date and time formats."""
    _save_or_show(recover_quarantine(spark, options.input).read("RetriedRows"), options)


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back upserted source files from a Parquet star schema."""
    _save_or_show(
        withdraw_files(spark, options.input, options.files).read("WithdrawnOrders"),
        options,
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a published star schema as CSV files for a dashboard."""
    publish_star(
        _read_published_star(spark, options.input, options), options.output, "csv"
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the dashboard report pages from a CSV star schema."""
    refresh_dashboard(
        spark,
        options.input,
        options.output,
        _build_filters(options),
        _read_regions(spark, options),
    )


def _summary(spark: SparkSession, options: Namespace) -> None:
    """Aggregate measures by attributes on a published star schema."""
    star = _read_published_star(spark, options.input, options).sliced(
        **_build_filters(options)
    )
    _save_or_show(summarize(star, options.measures, options.by), options)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Fail if a published star schema has unmapped or duplicate keys."""
    check_integrity(read_published_star(spark, options.input)).require_none(
        "unmapped", "repeated"
    )


def _changes(spark: SparkSession, options: Namespace) -> None:
    """Show the months in a published star schema whose totals changed since an earlier version."""
    publication = Publication(spark, options.input)
    latest = publication.latest()
    _save_or_show(
        compare_versions(
            publication.version(options.since or latest.number - 1), latest
        ),
        options,
    )


def _tables(spark: SparkSession, options: Namespace) -> None:
    """Print the directories containing the latest version of each published table."""
    version = Publication(spark, options.input).latest()
    if not version.number:
        raise PublicationError(f"Nothing is published in {options.input}")
    for name in sorted(version.tables):
        for folder in version.folders(name):
            print(f"{name}\t{folder}")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates tables from files arriving in a directory."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    _build_stream_writer(spark, options).trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    _save_or_show(get_named_queries()[options.name](spark, options.input), options)


def _build_stream_writer(spark: SparkSession, options: Namespace) -> DataStreamWriter:
    if options.job in _FEED_STREAMS:
        raw_df = read_parquet_stream(spark, options.input, schema.SHEET_ROWS)
        return _FEED_STREAMS[options.job](
            raw_df, options.output, free_form=options.free_form
        )
    if options.job == "workbooks":
        ingest_options = {
            "free_form": options.free_form,
            "null_values": options.null_values,
        }
        return ingest.ingest_workbooks(
            spark, options.input, options.output, options.sheet, **ingest_options
        )
    if (
        not options.star
        or (star := _read_published_star(spark, options.star, options)).locations
        is None
    ):
        raise ValidationError(
            "Region cards need --star, and --regions unless the star has a location table"
        )
    return live_tables.region_cards(
        read_parquet_stream(spark, options.input, star.fact.schema),
        star,
        options.output,
    )


def _read_regions(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schema.CITY_REGIONS).parquet(options.regions)
        if options.regions
        else None
    )


def _read_published_star(spark: SparkSession, path: str, options: Namespace) -> Star:
    star = read_published_star(spark, path)
    return star.located(_read_regions(spark, options)) if options.regions else star


def _build_load_options(spark: SparkSession, options: Namespace) -> dict:
    return {
        "strict": options.strict,
        "free_form": options.free_form,
        "city_regions": _read_regions(spark, options),
    }


def _build_filters(options: Namespace) -> Filters:
    attribute_filters = {attribute: values for attribute, *values in options.only}
    return {
        "order_date": Between(options.first_day, options.last_day),
        **attribute_filters,
    }


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(truncate=40)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Parsing sets ``run`` to the selected subcommand's handler."""
    arguments = {
        "input": {"help": "the file or folder to read"},
        "output": {"help": "the folder to publish to"},
        "job": {"choices": ["workbooks", *_FEED_STREAMS, "region-cards"]},
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "files": {"nargs": "+", "help": "the source_file names to withdraw"},
        "--null-values": {
            "nargs": "+",
            "default": [],
            "metavar": "TEXT",
            "help": "texts to read as empty cells",
        },
        "--sheet": {
            "default": schema.DEFAULT_SHEET,
            "help": "the sheet that holds the order lines",
        },
        "--numeric-text": {
            "action": "store_true",
            "help": "read numbers in text dates and times as day serials",
        },
        "--strict": {
            "action": "store_true",
            "help": "publish nothing if anything is invalid",
        },
        "--free-form": {
            "action": "store_true",
            "help": "infer unusual date and time layouts",
        },
        "--regions": {"help": "a Parquet table of city, province and region"},
        "--from": {
            "dest": "first_day",
            "type": date.fromisoformat,
            "help": "the first order date to report",
        },
        "--to": {
            "dest": "last_day",
            "type": date.fromisoformat,
            "help": "the last order date to report",
        },
        "--only": {
            "action": "append",
            "nargs": "+",
            "default": [],
            "help": "an attribute and its chosen values",
        },
        "--measures": {
            "nargs": "+",
            "required": True,
            "choices": MEASURES,
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--by": {
            "nargs": "+",
            "default": [],
            "metavar": "ATTRIBUTE",
            "help": "what to group by",
        },
        "--since": {
            "type": int,
            "help": "the version to compare with; by default the one before the latest",
        },
        "--star": {
            "help": "the published star that places the stores, for region-cards"
        },
        "--every": {
            "help": "keep running at this interval, such as '1 minute', instead of catching up once"
        },
        "--save": {
            "help": "a new folder for the result as Parquet; without it, the first rows are shown"
        },
    }
    commands = {
        "load-workbooks": (
            _load_workbooks,
            "input output --sheet --strict --free-form --null-values --regions",
        ),
        "load-table": (
            _load_table,
            "input output --numeric-text --strict --free-form --regions",
        ),
        "load-fact-csv": (_load_fact_csv, "input output"),
        "upsert": (_upsert, "input output --free-form --regions"),
        "recover": (_recover, "input --save"),
        "withdraw": (_withdraw, "input files --save"),
        "export": (_export, "input output --regions"),
        "dashboard": (_dashboard, "input output --from --to --only --regions"),
        "summary": (
            _summary,
            "input --measures --by --from --to --only --regions --save",
        ),
        "check": (_check, "input"),
        "changes": (_changes, "input --since --save"),
        "tables": (_tables, "input"),
        "stream": (
            _stream,
            "job input output --every --sheet --free-form --null-values --star --regions",
        ),
        "query": (_query, "name input --save"),
    }
    parser = ArgumentParser(
        prog="tillstar", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **arguments[argument])
    return parser
