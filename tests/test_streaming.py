"""Tests for streaming jobs under restarts, replays and out-of-order data. The invalid deliveries are synthetic."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    CITY_REGIONS,
    make_arrow_table,
    assert_same_rows,
    make_fact_line,
    make_df,
    make_raw_row,
    collect_sorted_rows,
    make_star,
    write_data_folder,
)
from tests.workbook_files import (
    HEADERS,
    load_accepted_workbook_rows,
    make_sheet_row,
    workbook,
    write_files,
)
from tillstar import schema
from tillstar.sources.filesystem import SharedPath
from tillstar.sources.publication import Publication, Version
from tillstar.sources.tables import read_parquet_stream
from tillstar.streaming import ingest, live_tables, queries


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that writes rows to the source directory and restarts the job to process all available data."""
    input_dir = tmp_path / "inbox {a,b}"
    input_dir.mkdir()

    def write_and_process(
        job, rows: list[dict], input_schema=schema.SHEET_ROWS
    ) -> Version:
        pq.write_table(
            make_arrow_table(rows, input_schema), input_dir / f"{uuid4().hex}.parquet"
        )
        job(read_parquet_stream(spark, str(input_dir), input_schema), output).trigger(
            availableNow=True
        ).start().awaitTermination()
        return Publication(spark, output).latest()

    return write_and_process


@pytest.mark.parametrize("published_before_the_stop", [False, True])
def test_batch_is_counted_exactly_once_after_crash_during_publish(
    deliver, monkeypatch, published_before_the_stop
):
    write_manifest = SharedPath.create_with_text

    def simulate_crash(manifest: SharedPath, text: str) -> None:
        if published_before_the_stop:
            write_manifest(manifest, text)
        raise OSError("power cut")

    deliver(live_tables.hourly_store_sales, [make_raw_row(2)])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(SharedPath, "create_with_text", simulate_crash)
        deliver(live_tables.hourly_store_sales, [make_raw_row(3)])
    tables = deliver(live_tables.hourly_store_sales, [make_raw_row(4)])
    assert tables.number == 3
    assert collect_sorted_rows(tables.read("HourlySales"), "lines", "revenue") == [
        (3, 30)
    ]


def test_ingest_quarantines_invalid_rows_and_rejects_reset_checkpoint(
    deliver, tmp_path
):
    deliver(ingest.ingest_lines, [make_raw_row(2), make_raw_row(3, cost="$6")])
    tables = deliver(ingest.ingest_lines, [make_raw_row(4)])
    assert collect_sorted_rows(tables.read("CleanLines"), "source_row", "cost") == [
        (2, 6),
        (4, 6),
    ]
    assert collect_sorted_rows(
        tables.read("Quarantine"), "source_row", "failed_rule", "cost"
    ) == [(3, "cost", "$6")]

    def ingest_with_new_checkpoint(raw_df, output_dir: str):
        return ingest.ingest_lines(raw_df, output_dir).option(
            "checkpointLocation", str(tmp_path / "elsewhere")
        )

    with pytest.raises(StreamingQueryException, match="was reset"):
        deliver(ingest_with_new_checkpoint, [make_raw_row(5)])


def test_future_dated_row_does_not_close_hourly_windows(deliver):
    deliver(
        live_tables.hourly_store_sales,
        [make_raw_row(2), make_raw_row(3, order_date="2031-01-01")],
    )
    on_time_row, late_row = (
        make_raw_row(4, received_at=datetime(2024, 1, 8, 8, 15, second))
        for second in (0, 1)
    )
    hourly_df = deliver(live_tables.hourly_store_sales, [on_time_row, late_row]).read(
        "HourlySales"
    )
    assert collect_sorted_rows(hourly_df, "order_date", "lines", "late_lines") == [
        (date(2024, 1, 6), 3, 1),
        (date(2031, 1, 1), 1, 0),
    ]


def test_resent_lines_are_deduplicated_after_restart(deliver):
    deliver(
        ingest.drop_resent_lines,
        [make_raw_row(2), make_raw_row(3), make_raw_row(3, source_file="sent at once")],
    )
    resent_rows = [
        make_raw_row(2, source_file="b", store=" Harbour", revenue="1e1"),
        make_raw_row(3, source_file="b", revenue="11"),
    ]
    lines_df = deliver(ingest.drop_resent_lines, resent_rows).read("DistinctLines")
    assert collect_sorted_rows(lines_df, "source_row", "revenue") == [
        (2, 10),
        (3, 10),
        (3, 11),
    ]


def test_latest_delivery_is_kept_regardless_of_processing_order(deliver):
    correction = {"source_file": "correction", "received_at": datetime(2024, 2, 1)}
    deliver(
        live_tables.latest_orders,
        [make_raw_row(2, **correction), make_raw_row(9, order_id=2)],
    )
    deliver(
        live_tables.latest_orders,
        [make_raw_row(2, source_file="original", revenue="99")],
    )
    tables = deliver(live_tables.latest_orders, [make_raw_row(3, **correction)])
    assert tables.rows_written["Orders"] == 1
    assert collect_sorted_rows(
        tables.read("Orders"),
        "order_id",
        "source_file",
        "lines",
        "revenue",
        "deliveries",
    ) == [
        (1, "correction", 2, 20, 2),
        (2, "a.xlsx", 1, 10, 1),
    ]


def test_scan_skips_detail_files_between_existing_and_new_keys(deliver):
    deliver(live_tables.latest_orders, [make_raw_row(order_id=1)])
    middle_key_dir = deliver(
        live_tables.latest_orders, [make_raw_row(order_id=500_000)]
    ).folders("OrdersDetails")[-1]
    # Corrupt the data pages but keep the footer, so any scan that does not skip the file fails.
    for path in Path(middle_key_dir).glob("*.parquet"):
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    orders_df = deliver(
        live_tables.latest_orders,
        [make_raw_row(3, order_id=1), make_raw_row(order_id=1_000_000)],
    ).read("Orders")
    assert collect_sorted_rows(orders_df, "order_id", "lines") == [
        (1, 2),
        (1_000_000, 1),
        (500_000, 1),
    ]
    with pytest.raises(StreamingQueryException):
        deliver(live_tables.latest_orders, [make_raw_row(3, order_id=500_000)])


def test_stream_infers_time_format_when_free_form_is_enabled(deliver):
    tables = deliver(
        partial(ingest.ingest_lines, free_form=True), [make_raw_row(order_time="7 pm")]
    )
    assert collect_sorted_rows(tables.read("CleanLines"), "order_time") == [
        ("19:00:00",)
    ]


def test_alert_is_raised_then_cleared_as_hourly_error_rate_drops(deliver, caplog):
    columns = ("files", "row_count", "alert", "worst_rule")
    first = deliver(live_tables.feed_health, [make_raw_row(2, store=None, cost=None)])
    assert collect_sorted_rows(first.read("FeedHealth"), *columns) == [
        (1, 1, True, "cost")
    ]
    assert "Too many rows are invalid" in caplog.text
    second = deliver(
        live_tables.feed_health,
        [make_raw_row(row_number) for row_number in range(3, 22)],
    )
    assert collect_sorted_rows(second.read("FeedHealth"), *columns) == [
        (1, 20, False, "cost")
    ]


def test_region_cards_count_order_split_across_batches_once(spark, deliver):
    star = make_star(spark, []).located(
        make_df(spark, CITY_REGIONS, schema.CITY_REGIONS)
    )

    def build_job(fact_df, output_dir: str):
        return live_tables.region_cards(fact_df, star, output_dir)

    deliver(
        build_job,
        [make_fact_line(1), make_fact_line(1, store_id="unknown")],
        schema.FACT_SALES,
    )
    tables = deliver(
        build_job,
        [make_fact_line(1), make_fact_line(2, store_id="unknown")],
        schema.FACT_SALES,
    )
    assert collect_sorted_rows(
        tables.read("RegionCards"), "region", "orders", "revenue"
    ) == [("Central", 1, 20), (None, 2, 20)]


def test_each_uploaded_workbook_is_loaded_once(
    spark, tmp_path, output, monkeypatch, configure
):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": 2})
    valid_xlsx = workbook([HEADERS, make_sheet_row()])
    original_screen = ingest.screen_workbooks
    mid_batch_uploads = [{}, {"copy 100%.xlsx": valid_xlsx}]

    def screen_with_mid_batch_upload(*args):
        write_files(Path(upload_dir), mid_batch_uploads.pop())
        return original_screen(*args)

    monkeypatch.setattr(ingest, "screen_workbooks", screen_with_mid_batch_upload)
    for batch_files in (
        {"a.xlsx": valid_xlsx, "empty.xlsx": b""},
        {"cut.xlsx": valid_xlsx[:99]},
    ):
        upload_dir = write_files(tmp_path / "uploads [new]", batch_files)
        ingest.ingest_workbooks(spark, upload_dir, output).trigger(
            availableNow=True
        ).start().awaitTermination()
    tables = Publication(spark, output).latest()
    assert collect_sorted_rows(tables.read("CleanLines"), "source_file") == [
        ("a.xlsx",),
        ("copy 100%.xlsx",),
    ]
    assert collect_sorted_rows(tables.read("Ledger"), "source_file", "status") == [
        ("a.xlsx", "loaded"),
        ("copy 100%.xlsx", "loaded"),
        ("cut.xlsx", "unreadable"),
        ("empty.xlsx", "unreadable"),
    ]
    assert len(list(Path(upload_dir).iterdir())) == 4


def test_sample_workbook_ledger_matches_sql_reference(spark, data_dir):
    _, expected_ledger = load_accepted_workbook_rows(data_dir)
    assert_same_rows(queries.stream_workbook_arrivals(spark, data_dir), expected_ledger)


def test_ledger_is_empty_without_workbooks(spark, tmp_path):
    assert queries.stream_workbook_arrivals(
        spark, write_data_folder(tmp_path)
    ).isEmpty()
