"""Tests for star schema updates with too many incoming order IDs to broadcast. All sales data is synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    CITY_REGIONS,
    PRODUCTS,
    STORES,
    make_fact_line,
    make_raw_row,
    collect_sorted_rows,
    write_data_folder,
)
from tests.test_csv import FACT_HEADER, RECORD
from tillstar.operators.sifting import rows_off_list, rows_on_list
from tillstar.plans import queries

NEW_ORDER_COUNT = 12_000


@pytest.fixture
def sales(tmp_path, configure) -> str:
    """Write a dataset with many new orders in two loads, a correction, a late order and a file with a row to retry."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    first, second, faulty = (
        {"source_file": name, "received_at": datetime(2021, month, 1)}
        for name, month in (("first", 3), ("second", 5), ("faulty", 6))
    )
    order_ids = [pow(7, i + 30, 2**61 - 1) for i in range(NEW_ORDER_COUNT)]
    rows = [
        make_raw_row(n, order_id=order_id, **(first, second)[n % 2])
        for n, order_id in enumerate(order_ids, 10)
    ]
    rows += [
        make_raw_row(2, order_id=1, revenue="7", **first),
        make_raw_row(2, order_id=4, order_date="2023-05-02", revenue="1", **second),
        make_raw_row(2, order_id=1, revenue="8", **faulty),
        make_raw_row(3, order_id=2, order_time="7 pm", **faulty),
    ]
    fact_rows = [make_fact_line(order_id, "2023-05-01") for order_id in (1, 2, 3)]
    dimensions = {
        "dim_store": STORES,
        "dim_product": PRODUCTS,
        "city_regions": CITY_REGIONS,
    }
    return write_data_folder(
        tmp_path, fact_sales=fact_rows, sheet_rows=rows, **dimensions
    )


def find_line_shuffles(plans: list[str]) -> list[str]:
    """Return the Exchange nodes that hash-partition full order lines by order_id."""
    exchange_pattern = (
        r"Exchange\nInput .*unit_price.*\nArguments: hashpartitioning\(order_id.*"
    )
    assert plans
    return re.findall(exchange_pattern, "\n".join(plans))


def count_lines_shuffled_by_order(df: DataFrame) -> int:
    """Execute the query and return the number of full order lines shuffled by order_id."""

    def count_shuffled(node) -> int:
        is_order_shuffle = (
            node.nodeName() == "Exchange"
            and "(order_id" in node.outputPartitioning().toString()
        )
        is_line_shuffle = is_order_shuffle and "unit_price" in node.output().toString()
        child_total = sum(
            count_shuffled(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_total + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_line_shuffle
            else 0
        )

    df.collect()
    return count_shuffled(df._jdf.queryExecution().executedPlan())


def test_upsert_labels_origin_without_shuffling_lines_by_order(
    spark, sales, written_plans
):
    fact_df = queries.upsert_orders_into_fact(spark, sales)
    fact_df.write.parquet(f"{sales}/result")
    assert collect_sorted_rows(
        fact_df.filter("order_id < 5"), "order_id", "origin", "revenue"
    ) == [
        (1, "replaced", 8),
        (2, "kept", 10),
        (3, "kept", 10),
        (4, "inserted", 1),
    ]
    assert collect_sorted_rows(
        fact_df.filter("order_id >= 5").groupBy("origin").count()
    ) == [("inserted", NEW_ORDER_COUNT)]
    assert find_line_shuffles(written_plans) == []


def test_withdrawal_does_not_shuffle_history_by_order(spark, sales, written_plans):
    withdrawn_df = queries.withdraw_deliveries(spark, sales)
    assert collect_sorted_rows(withdrawn_df) == [
        (1, "earlier_delivery", "faulty", 1, 8, "first", 1, 7)
    ]
    assert find_line_shuffles(written_plans) == []


def test_second_load_does_not_shuffle_existing_lines_by_order(
    spark, sales, written_plans
):
    stage_totals_df = (
        queries.maintain_location_and_calendar(spark, sales)
        .groupBy("stage")
        .sum("lines")
    )
    assert collect_sorted_rows(stage_totals_df) == [
        (0, 3),
        (1, NEW_ORDER_COUNT // 2 + 3),
        (2, NEW_ORDER_COUNT + 4),
    ]
    assert find_line_shuffles(written_plans) == []


def test_recovery_does_not_shuffle_fact_table_by_order(spark, sales, written_plans):
    retried_df = queries.recover_quarantined_rows(spark, sales)
    assert collect_sorted_rows(
        retried_df, "source_row", "outcome", "order_time", "order_lines"
    ) == [(3, "current", "19:00:00", 1)]
    assert find_line_shuffles(written_plans) == []


def test_restated_months_are_found_without_shuffling_lines_by_order(
    spark, sales, written_plans
):
    assert collect_sorted_rows(queries.restated_months(spark, sales)) == [
        ("2023-05", 3, 3, 30, 21),
        ("2024-01", 0, NEW_ORDER_COUNT + 1, 0, 10 * NEW_ORDER_COUNT + 8),
    ]
    assert find_line_shuffles(written_plans) == []


def test_only_conflicting_lines_are_shuffled_by_order_when_broadcast_is_disabled(
    spark, sales, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    shuffled_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_shuffled(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_write(writer, *args, **kwargs)
        if "unit_price" in writer._df.columns:
            shuffled_counts.append(count_lines_shuffled_by_order(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffled)
    assert collect_sorted_rows(queries.restated_months(spark, sales)) == [
        ("2023-05", 3, 3, 30, 21),
        ("2024-01", 0, NEW_ORDER_COUNT + 1, 0, 10 * NEW_ORDER_COUNT + 8),
    ]
    assert 0 < sum(shuffled_counts) <= 3


@pytest.mark.parametrize("n_bits", [1, 8, 2**20])
def test_semi_and_anti_joins_are_exact_despite_hash_collisions(spark, n_bits):
    df = spark.createDataFrame(
        [("line", key) for key in [None, *range(20)] * 2], "value string, key long"
    )
    keys_df = spark.createDataFrame([(key,) for key in (None, 3, 3, 7, 99)], "key long")
    for filter_fn, join_type in (
        (rows_on_list, "left_semi"),
        (rows_off_list, "left_anti"),
    ):
        assert collect_sorted_rows(
            filter_fn(df, keys_df, ["key"], n_bits)
        ) == collect_sorted_rows(df.join(keys_df, "key", join_type), "value", "key")


def test_backfill_scans_archives_once_and_writes_lines_once(
    spark, tmp_path, written_plans
):
    archive = "\n".join(
        [FACT_HEADER, RECORD.rpartition(",")[0] + ',"two\nlines"']
    ).encode()
    folder = write_data_folder(
        tmp_path,
        fact_exports=[(f"{i}.csv", archive) for i in range(3)],
        fact_sales=[make_fact_line(22)],
        sheet_rows=[make_raw_row(2, order_id=33)],
    )
    assert collect_sorted_rows(
        queries.consolidate_sales_history(spark, folder), "origin", "customer_type"
    ) == [
        *[("archive", "two\nlines")] * 3,
        ("feed", "New"),
        ("published", "New"),
    ]
    plans = "\n".join(written_plans)
    assert len(re.findall(r"\) Scan text", plans)) == 1
    assert (
        len(re.findall(r"AdaptiveSparkPlan\nOutput .*unit_price.*origin", plans)) == 1
    )
