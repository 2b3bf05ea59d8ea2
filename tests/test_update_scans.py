"""Tests for how often star schema updates scan large tables. All sales data, including edge cases, is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    PRODUCTS,
    STORES,
    make_fact_line,
    feed,
    make_df,
    collect_sorted_rows,
    make_star,
    write_data_folder,
)
from tests.test_star_updates import delivery
from tillstar.operators.sifting import rows_off_list, rows_on_list
from tillstar.plans import queries
from tillstar.plans.incremental import lines_with_origin, upsert_orders
from tillstar.plans.publish import publish_star
from tillstar.plans.repairs import recover_quarantine, withdraw_files
from tillstar.sources.publication import Publication
from tillstar.sources.scratch import stored

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plans(spark, written_plans, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written, checkpointed or collected during a test."""

    def with_plan_capture(action):
        def wrapper(df: DataFrame, *args, **kwargs):
            written_plans.append(get_formatted_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return written_plans


def find_parquet_scans(plans: list[str], substring: str) -> list[str]:
    """Return the Parquet scan nodes that contain the substring, such as a path or column name."""
    return [
        scan
        for scan in re.findall(r"\) Scan parquet *\n(?:.+\n)+", "\n".join(plans))
        if substring in scan
    ]


@pytest.mark.parametrize(("threshold", "passes"), [("1m", 1), (-1, 2)])
def test_rows_are_scanned_once_unless_keys_cannot_be_broadcast(
    spark, configure, threshold, passes
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    df = stored(
        make_df(
            spark,
            [("line", key) for key in [None, *range(9)] * 2],
            "value string, key long",
        )
    )
    keys_df = stored(
        make_df(spark, [(key,) for key in (None, 3, 3, 7, 99)], "key long")
    )
    for filter_fn, join_type in (
        (rows_on_list, "left_semi"),
        (rows_off_list, "left_anti"),
    ):
        assert collect_sorted_rows(
            filter_fn(df, keys_df, ["key"])
        ) == collect_sorted_rows(df.join(keys_df, "key", join_type), "value", "key")
    assert (
        len(
            find_parquet_scans(
                [get_formatted_plan(rows_off_list(df, keys_df, ["key"]))],
                "value:string",
            )
        )
        == passes
    )


def test_upsert_scans_fact_table_and_cleaned_feed_three_times_each(
    spark, output, plans
):
    publish_star(make_star(spark, [make_fact_line(1), make_fact_line(2)]), output)
    upserted = upsert_orders(
        feed(spark, delivery("new", 1, {}, {"order_id": 3, "store": "Annex"})), output
    )
    lines_with_origin(upserted)
    # One scan each for the keys, the replaced lines and the retained lines.
    assert len(find_parquet_scans(plans, "FactSales")) == 3
    # One scan each for the dimension members, the valid lines and the quarantined rows.
    assert len(find_parquet_scans(plans, "failed_rule")) == 3


@pytest.mark.parametrize("threshold", ["1m", -1])
def test_origin_labels_handle_null_ids_duplicate_lines_and_multi_month_orders(
    spark, output, configure, threshold
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    existing_lines = [
        (None, "2023-05-01"),
        (1, "2023-05-01"),
        (2, "2023-05-01"),
        (8, "2023-06-01"),
        (9, "2023-07-01"),
    ]
    before = publish_star(
        make_star(spark, [make_fact_line(*line) for line in existing_lines] * 2), output
    )
    incoming_lines = [
        (1, "2024-01-06"),
        (2, "2023-05-02"),
        (2, "2024-01-06"),
        *[(3, "2023-06-02")] * 2,
        (3, "2024-01-06"),
    ]
    rows = [
        *delivery("early", 1, {"order_id": 3, "order_date": "2023-07-02"}),
        *delivery(
            "late",
            2,
            *(
                {"order_id": order_id, "order_date": order_date}
                for order_id, order_date in incoming_lines
            )
        ),
        *delivery(
            None,
            3,
            {"order_id": 4, "order_date": "2023-06-03"},
            {"order_id": None},
            {"store": None},
        ),
    ]
    after = upsert_orders(feed(spark, rows), output)
    assert collect_sorted_rows(
        lines_with_origin(after).groupBy("order_id", "origin").count()
    ) == [
        (1, "replaced", 1),
        (2, "replaced", 2),
        (3, "inserted", 3),
        (4, "inserted", 1),
        (8, "kept", 2),
        (9, "kept", 2),
        (None, "kept", 2),
    ]
    assert after.folders("FactSales", ["2023-07"]) == before.folders(
        "FactSales", ["2023-07"]
    )
    assert {
        "DimStore": 4,
        "DimProduct": 4,
        "DimDate": 5,
        "OrderHistory": 12,
    }.items() <= after.rows_written.items()

    unchanged = upsert_orders(feed(spark, []), output)
    assert collect_sorted_rows(
        lines_with_origin(unchanged).groupBy("origin").count()
    ) == [("kept", 13)]
    assert unchanged.folders("FactSales") == after.folders("FactSales")


def test_recovery_scans_full_fact_table_and_history_once(spark, output, plans):
    publish_star(
        make_star(
            spark, [make_fact_line(9, "2023-01-01"), make_fact_line(2, "2023-05-01")]
        ),
        output,
    )
    rows = delivery(
        "new", 1, {}, {"order_time": "7 pm"}, {"order_id": 2, "order_time": "7 pm"}
    )
    upsert_orders(feed(spark, rows), output)
    plans.clear()
    recover_quarantine(spark, output)
    assert len(find_parquet_scans(plans, "FactSales/part=2023-01")) == 1
    assert len(find_parquet_scans(plans, "OrderHistory")) == 1


@pytest.mark.parametrize("threshold", ["1m", -1])
def test_recovery_handles_null_ids_duplicate_lines_and_withdrawn_orders(
    spark, output, configure, threshold
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    existing_lines = [
        (None, "2023-05-01"),
        (1, "2023-05-01"),
        (1, "2023-06-01"),
        (2, "2023-07-01"),
    ]
    publish_star(
        make_star(spark, [make_fact_line(*line) for line in existing_lines] * 2), output
    )
    rows = [
        *delivery(
            "odd",
            1,
            *(
                {"order_id": order_id, "order_time": "7 pm"}
                for order_id in (1, 1, 2, 3, 4, None)
            )
        ),
        *delivery("bad", 2, {"order_id": 2}, {"order_id": 3}),
        *delivery("good", 3, {"order_id": 4, "revenue": "6"}),
    ]
    upsert_orders(feed(spark, rows), output)
    withdraw_files(spark, output, ["bad"])
    star = recover_quarantine(spark, output)
    assert collect_sorted_rows(
        star.read("RetriedRows"),
        "source_row",
        "outcome",
        "order_lines",
        "order_revenue",
    ) == [
        (2, "current", 2, 20),
        (3, "current", 2, 20),
        (4, "current", 1, 10),
        (5, "current", 1, 10),
        (6, "superseded", 1, 6),
        (7, "quarantined", None, None),
    ]
    assert collect_sorted_rows(star.read("FactSales").groupBy("order_id").count()) == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (None, 2),
    ]
    published_df = star.read("OrderHistory").filter("source_file IS NULL")
    assert collect_sorted_rows(published_df.groupBy("order_id").count()) == [
        (1, 4),
        (2, 2),
    ]


@pytest.fixture
def backfill(spark, tmp_path, output, monkeypatch):
    """Return a function that consolidates the given tables and returns the latest published version."""
    monkeypatch.setattr(queries, "new_folder", lambda *_: output)

    def run(**tables):
        queries.consolidate_sales_history(spark, write_data_folder(tmp_path, **tables))
        return Publication(spark, output).latest()

    return run


def test_backfill_scans_source_fact_twice_and_output_fact_once(backfill, plans):
    backfill(fact_sales=[make_fact_line(2)], sheet_rows=delivery("new", 1, {}))
    assert len(find_parquet_scans(plans, "fact_sales.parquet")) == 2
    assert len(find_parquet_scans(plans, "FactSales")) == 1


def test_backfill_accounts_for_null_keys_and_duplicate_lines(backfill):
    # A line with a null date has no month partition, so the totals must count it as accepted but not written.
    null_date_line = make_fact_line(3) | {"order_date": None}
    existing_lines = [
        make_fact_line(None),
        make_fact_line(1, "2023-05-01"),
        make_fact_line(2, store_id=None),
        null_date_line,
    ]
    rows = delivery("old", 1, {"store": "Annex"}) + delivery(
        "new", 2, {}, {}, {"order_id": None}
    )
    star = backfill(
        fact_sales=existing_lines * 2,
        sheet_rows=rows,
        dim_store=STORES,
        dim_product=PRODUCTS,
    )
    expected_totals = [
        ("archive", 0, 0, 0),
        ("feed", 3, 1, 2),
        ("published", 8, 2, 4),
        ("workbook", 0, 0, 0),
    ]
    assert collect_sorted_rows(star.read("SourceTotals")) == expected_totals
    assert collect_sorted_rows(star.read("UnknownKeys")) == [
        ("store", None, "unmapped", 2, 20)
    ]
    assert collect_sorted_rows(star.read("DimDate"), "day_name", "is_weekend") == [
        ("Saturday", True)
    ]
    assert collect_sorted_rows(star.read("DimStore")) == STORES


def test_empty_backfill_reports_zero_counts_for_every_source(backfill):
    totals_df = backfill().read("SourceTotals")
    assert (
        totals_df.schema.simpleString()
        == "struct<origin:string,accepted:bigint,superseded:bigint,written:bigint>"
    )
    assert collect_sorted_rows(totals_df) == [
        (origin, 0, 0, 0) for origin in ("archive", "feed", "published", "workbook")
    ]
