"""Tests for updating a stored star schema across multiple loads. The invalid deliveries are synthetic."""

from datetime import date, datetime

from tests.support import (
    CITY_REGIONS,
    PRODUCTS,
    STORES,
    assert_same_rows,
    make_fact_line,
    feed,
    make_df,
    make_raw_row,
    collect_sorted_rows,
    make_star,
    write_data_folder,
)
from tests.test_csv import FACT_HEADER, RECORD
from tests.workbook_files import HEADERS, make_sheet_row, workbook
from tillstar import schema
from tillstar.plans import queries
from tillstar.plans.incremental import upsert_orders
from tillstar.plans.load import load_table
from tillstar.plans.publish import publish_star
from tillstar.plans.repairs import recover_quarantine, withdraw_files
from tillstar.sources.publication import Publication


def delivery(source_file: str, day: int, *rows: dict) -> list[dict]:
    metadata = {"source_file": source_file, "received_at": datetime(2024, 2, day)}
    return [
        make_raw_row(row_number, **metadata, **overrides)
        for row_number, overrides in enumerate(rows, 2)
    ]


def test_upserts_update_location_date_and_quarantine_tables(spark, output):
    first = delivery("first", 1, {}, {"order_time": "7 pm", "revenue": "3"})
    load_table(
        feed(spark, first),
        output,
        city_regions=make_df(spark, CITY_REGIONS, schema.CITY_REGIONS),
    )
    second = delivery(
        "second",
        2,
        {"order_id": 2, "city": "Westby", "order_date": "8th of Jan 2024"},
        {"cost": "$6"},
    )
    for _ in range(2):
        star = upsert_orders(feed(spark, second), output, free_form=True)
        assert collect_sorted_rows(star.read("DimLocation"), "city", "region") == [
            ("Midham", "Central"),
            ("Westby", "West"),
        ]
        assert collect_sorted_rows(star.read("DimDate"), "day_name", "is_weekend") == [
            ("Monday", False),
            ("Saturday", True),
        ]
        assert collect_sorted_rows(
            star.read("Quarantine"), "source_file", "source_row"
        ) == [("first", 3), ("second", 3)]
        assert collect_sorted_rows(
            star.read("OrderHistory"), "order_id", "source_file"
        ) == [(2, "second")]

    recovered = recover_quarantine(spark, output)
    assert collect_sorted_rows(recovered.read("FactSales"), "order_id", "revenue") == [
        (1, 3),
        (1, 10),
        (2, 10),
    ]


def test_recovery_merges_rows_into_their_delivery_and_keeps_latest_delivery(
    spark, output
):
    publish_star(
        make_star(spark, [make_fact_line(3, "2023-05-01"), make_fact_line(4)]), output
    )
    rows = [
        *delivery("early", 1, {"order_id": 2, "order_time": "14h05"}),
        *delivery(
            "late",
            2,
            {"order_id": 1},
            {"order_id": 1, "order_time": "7 pm", "revenue": "1"},
            {"order_id": 2},
            {
                "order_id": 3,
                "order_date": "2024.04.16",
                "store": "Annex",
                "revenue": "2",
            },
            {"order_id": 4, "order_date": "9th of March 2024", "order_time": "closing"},
        ),
    ]
    upsert_orders(feed(spark, rows), output)
    star = recover_quarantine(spark, output)
    default_date = date(2024, 1, 6)
    assert collect_sorted_rows(star.read("RetriedRows")) == [
        ("early", 2, "superseded", None, default_date, "14:05:00", 1, 10),
        ("late", 3, "current", None, default_date, "19:00:00", 2, 11),
        ("late", 5, "current", None, date(2024, 4, 16), "08:15:00", 1, 2),
        ("late", 6, "quarantined", "order_time", date(2024, 3, 9), None, None, None),
    ]
    assert collect_sorted_rows(star.read("FactSales"), "order_id", "revenue") == [
        (1, 1),
        (1, 10),
        (2, 10),
        (3, 2),
        (4, 10),
    ]
    assert ("STR_005", "Annex", "Midham") in collect_sorted_rows(star.read("DimStore"))
    assert collect_sorted_rows(
        star.read("Quarantine"), "source_row", "order_date.cell"
    ) == [(6, "9th of March 2024")]

    rerun = recover_quarantine(spark, output)
    for table in ("FactSales", "DimStore", "DimDate", "Quarantine", "OrderHistory"):
        assert_same_rows(rerun.read(table), star.read(table))


def test_withdrawal_rolls_orders_back_to_previous_version(spark, output):
    publish_star(
        make_star(spark, [make_fact_line(2, "2023-05-01", revenue=7)] * 2), output
    )
    good_rows = delivery("good", 1, {"order_id": 1, "revenue": "5"})
    bad_rows = delivery(
        "bad", 2, *({"order_id": order_id} for order_id in (1, 2, 3, 3, 4))
    )
    upsert_orders(feed(spark, good_rows), output)
    upsert_orders(
        feed(
            spark, [*bad_rows, *delivery("later", 3, {"order_id": 4, "revenue": "6"})]
        ),
        output,
    )

    star = withdraw_files(spark, output, ["bad", "never sent"])
    assert collect_sorted_rows(star.read("WithdrawnOrders")) == [
        (1, "earlier_delivery", "bad", 1, 10, "good", 1, 5),
        (2, "published", "bad", 1, 10, None, 2, 14),
        (3, "removed", "bad", 2, 20, None, 0, 0),
    ]
    assert collect_sorted_rows(star.read("FactSales"), "order_id", "revenue") == [
        (1, 5),
        (2, 7),
        (2, 7),
        (4, 6),
    ]
    rerun = withdraw_files(spark, output, ["bad"])
    assert rerun.read("WithdrawnOrders").isEmpty() and rerun.folders(
        "FactSales"
    ) == star.folders("FactSales")


def test_consolidation_keeps_each_order_from_highest_priority_source(
    spark, tmp_path, output, monkeypatch
):
    archive = "\n".join(
        [FACT_HEADER, *(f"{order_id}{RECORD[1:]}" for order_id in (1, 1, 2))]
    ).encode()
    upload = workbook(
        [
            HEADERS,
            make_sheet_row(order_id=4, store="Annex"),
            make_sheet_row(order_id=" 3"),
        ]
    )
    received_at = datetime(2020, 1, 1)
    rows = delivery("old", 1, {"order_id": 3, "store": "Aaa"}) + delivery(
        "new", 2, {"order_id": 3}, {"order_id": 4}
    )
    folder = write_data_folder(
        tmp_path,
        fact_exports=[("sound.csv", archive), ("empty.csv", b"")],
        fact_sales=[make_fact_line(2, store_id="gone"), make_fact_line(3)],
        sheet_rows=rows,
        workbooks=[
            ("a.xlsx", received_at, upload),
            ("copy.xlsx", received_at, upload),
            ("cut.xlsx", received_at, upload[:99]),
        ],
        dim_store=STORES,
        dim_product=PRODUCTS,
        city_regions=CITY_REGIONS,
    )
    monkeypatch.setattr(queries, "new_folder", lambda *_: output)
    assert collect_sorted_rows(
        queries.consolidate_sales_history(spark, folder),
        "order_id",
        "origin",
        "store_id",
    ) == [
        (" 3", "workbook", "STR_002"),
        *[("1", "archive", "STR_002")] * 2,
        ("2", "published", "gone"),
        ("3", "feed", "STR_002"),
        ("4", "workbook", "STR_005"),
    ]
    star = Publication(spark, output).latest()
    expected_totals = [
        ("archive", 3, 1, 2),
        ("feed", 3, 2, 1),
        ("published", 2, 1, 1),
        ("workbook", 4, 2, 2),
    ]
    assert collect_sorted_rows(star.read("SourceTotals")) == expected_totals
    assert collect_sorted_rows(star.read("UnknownKeys"), "key_value") == [("gone",)]
    expected_row_counts = {
        "RejectedFiles": 1,
        "RejectedWorkbooks": 1,
        "DimDate": 1,
        "DimLocation": 4,
    }
    assert expected_row_counts.items() <= star.rows_written.items()
