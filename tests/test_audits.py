"""Tests for data quality audits and the logging of findings, using synthetic errors and hand-computed results."""

import logging
from datetime import date, datetime

from tests.support import (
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
from tillstar import schema
from tillstar.catalog import get_named_queries
from tillstar.findings import log_findings
from tillstar.quality.audits import find_conflicting_orders, find_reporting_gaps
from tillstar.quality.deliveries import find_resent_files, reconcile_files
from tillstar.quality.spelling import suggest_matches
from tillstar.reports.prices import price_periods

LATER_TIMESTAMP = datetime(2024, 2, 1)


def test_only_valid_corrections_supersede_rows(spark):
    original = [
        make_raw_row(2, order_id=1),
        make_raw_row(3, order_id=2),
        make_raw_row(4, order_id=3, revenue="$5"),
    ]
    correction = [
        make_raw_row(
            2,
            source_file="b.xlsx",
            received_at=LATER_TIMESTAMP,
            order_id=1,
            revenue="7",
        ),
        make_raw_row(
            3,
            source_file="b.xlsx",
            received_at=LATER_TIMESTAMP,
            order_id=2,
            revenue="8",
            store=None,
        ),
    ]
    assert collect_sorted_rows(reconcile_files(feed(spark, original + correction))) == [
        ("a.xlsx", 3, 1, 1, 1, 0, 10, 10),
        ("b.xlsx", 2, 1, 0, 1, 8, 0, 7),
    ]


def test_duplicate_file_detection_requires_same_cell_values_and_positions(spark):
    original_rows = [make_raw_row(2, store=None, city="Midham"), make_raw_row(3)]
    later_files = {
        "0 copy": original_rows,
        "cells shifted": [make_raw_row(2, store="Midham", city=None), make_raw_row(3)],
        "rows swapped": [make_raw_row(3, store=None, city="Midham"), make_raw_row(2)],
        "part": original_rows[:1],
    }
    later_rows = [
        row | {"source_file": name, "received_at": LATER_TIMESTAMP}
        for name, rows in later_files.items()
        for row in rows
    ]
    assert collect_sorted_rows(
        find_resent_files(feed(spark, original_rows + later_rows))
    ) == [("0 copy", "a.xlsx", 2)]


def test_suggests_closest_store_match_in_same_city(spark):
    expected = [
        ("HARBOUR", "midham", "STR_002", 0),
        ("Harbor", "Midham", "STR_002", 1),
        ("Stations", "Northam", "STR_004", 1),
        ("Statoin", "Northam", None, None),
        ("Airport", "Midham", None, None),
    ]
    lines_df = make_df(
        spark,
        [("Harbour", "Midham"), *[row[:2] for row in expected]],
        "store string, city string",
    )
    suggestions_df = suggest_matches(
        lines_df,
        make_df(spark, STORES, schema.DIM_STORE),
        "store_id",
        ["store", "city"],
    )
    assert_same_rows(suggestions_df.drop("lines"), expected)


def test_orders_conflict_only_on_order_level_attributes(spark):
    lines = [
        make_fact_line(1),
        make_fact_line(1, product_id="PRD_0001"),
        make_fact_line(2),
        make_fact_line(2, payment_method="cash"),
    ]
    assert collect_sorted_rows(
        find_conflicting_orders(make_star(spark, lines).fact)
    ) == [(2, 1, 1, 2, 1, 2, 20)]


def test_reporting_gaps_ignore_days_without_sales_in_any_store(spark):
    sales_days_by_store = {
        "always": [1, 2, 3, 9, 10, 11, 12],
        "paused": [1, 10],
        "late": [11, 12],
    }
    lines = [
        make_fact_line(1, date(2024, 1, day), store_id=store)
        for store, days in sales_days_by_store.items()
        for day in days
    ]
    assert_same_rows(
        find_reporting_gaps(make_star(spark, lines).fact, min_days=2),
        [
            ("paused", date(2024, 1, 2), date(2024, 1, 9), 3, False),
            ("paused", date(2024, 1, 11), date(2024, 1, 12), 2, True),
        ],
    )


def test_reverted_price_starts_new_period(spark):
    prices = {1: 5, 2: 5, 3: 0, 4: -5, 6: 4, 9: 5}
    lines = [
        make_fact_line(1, date(2024, 1, day), unit_price=price)
        for day, price in prices.items()
    ]
    assert collect_sorted_rows(
        price_periods(make_star(spark, lines)),
        "valid_from",
        "valid_to",
        "list_price",
        "previous_price",
    ) == [
        (date(2024, 1, 1), date(2024, 1, 5), 5, None),
        (date(2024, 1, 6), date(2024, 1, 8), 4, 5),
        (date(2024, 1, 9), None, 5, 4),
    ]


def test_queries_log_duplicate_keys_unmatched_keys_and_skipped_files(
    spark, tmp_path, caplog
):
    data_dir = write_data_folder(
        tmp_path,
        dim_store=STORES,
        sheet_rows=[make_raw_row(store="Annex")],
        workbooks=[("broken.xlsx", LATER_TIMESTAMP, b"?")],
    )
    for query_name, expected_text in {
        "check_many_to_one_joins": '{"store":"Station"}',
        "lookup_dimension_keys": "Annex",
        "scan_workbooks": "broken.xlsx",
    }.items():
        caplog.clear()
        get_named_queries()[query_name](spark, data_dir)
        assert expected_text in caplog.text


def test_truncated_findings_log_points_to_full_results(spark, caplog):
    log_findings(
        logging.getLogger("tillstar"), "Rejected files", spark.range(1000), "the ledger"
    )
    assert "id=0\n" in caplog.text and "id=999" not in caplog.text
    assert caplog.text.rstrip().endswith("all are in the ledger")
