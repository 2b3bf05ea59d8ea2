"""End-to-end tests for the batch jobs. Invalid inputs are synthetic test data."""

import csv
import logging
import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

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
    sample_fact_lines,
    make_star,
    write_data_folder,
)
from tests.workbook_files import (
    HEADERS,
    load_accepted_workbook_rows,
    make_sheet_row,
    make_styled_cell,
    workbook,
    write_files,
)
from tillstar import schema
from tillstar.catalog import get_sql_definitions
from tillstar.errors import IntegrityError, PublicationError, ValidationError
from tillstar.plans import incremental, queries
from tillstar.plans.dashboard import refresh_dashboard
from tillstar.plans.load import load_table, load_workbooks
from tillstar.plans.publish import publish_star, read_published_star
from tillstar.sources.csv_export import write_csv
from tillstar.sources.publication import Publication

VALID_WORKBOOK = workbook(
    [
        HEADERS,
        make_sheet_row(
            order_id=" W-1",
            order_date=make_styled_cell("date", 45351),
            order_time=0.75,
            product="Tea, iced",
        ),
        make_sheet_row(store=" Airport ", revenue=2.6550000000000002),
    ]
)
INVALID_WORKBOOK = workbook(
    [
        HEADERS,
        make_sheet_row(store="Unseen"),
        make_sheet_row(city=" "),
        make_sheet_row(quantity=-1),
    ]
)

CORRECTIONS = [
    make_raw_row(2, source_file="early", order_id=5, revenue="99"),
    *[
        make_raw_row(
            row_number,
            source_file="late",
            received_at=datetime(2025, 2, 1),
            order_id=5,
            order_date="2024-02-29",
        )
        for row_number in (2, 3)
    ],
    make_raw_row(
        4, source_file="late", order_id=6, order_date="2024-03-01", store="Annex"
    ),
    make_raw_row(5, source_file="late", order_id=1, quantity="-1"),
]


def read_exported_records(version, table: str) -> list[str]:
    files = [
        path for folder in version.folders(table) for path in Path(folder).glob("*.csv")
    ]
    return sorted(
        record for path in files for record in path.read_text("utf-8").splitlines()[1:]
    )


def test_load_workbooks_publishes_csv_star_and_rejects_invalid_files(
    spark, tmp_path, output, caplog
):
    uploads = write_files(
        tmp_path / "uploads",
        {
            "sound.xlsx": VALID_WORKBOOK,
            "faulty.xlsx": INVALID_WORKBOOK,
            "other.txt": b"hello",
        },
    )
    with caplog.at_level(logging.INFO, "tillstar"):
        result = load_workbooks(spark, uploads, output)

    assert (result.rows_loaded, result.repaired_hours) == (2, 1)
    assert read_exported_records(result.version, "FactSales") == [
        " W-1,2024-02-29,18:00:00,18,STR_002,PRD_0002,2,5.00,0.00,10.00,6.00,4.00,Cash,New",
        "1,2024-01-06,08:15:00,8,STR_001,PRD_0001,2,5.00,0.00,2.66,6.00,4.00,Cash,New",
    ]
    assert read_exported_records(result.version, "DimStore") == [
        "STR_001,Airport,Midham",
        "STR_002,Harbour,Midham",
    ]
    assert (
        read_exported_records(result.version, "DimProduct")[1]
        == 'PRD_0002,"Tea, iced",Coffee,Large'
    )
    assert (
        read_exported_records(result.version, "DimDate")[1]
        == "2024-02-29,2024,1,Feb,29,Thursday"
    )
    assert collect_sorted_rows(result.version.read("RejectedWorkbooks")) == [
        ("faulty.xlsx", "invalid_rows", None, "quantity", 1, "4"),
        ("other.txt", "unreadable", None, None, None, None),
    ]
    assert all(
        text in caplog.text
        for text in ("faulty.xlsx", "other.txt", "1 hours repaired", "'DimStore': 2")
    )


def test_strict_load_writes_nothing_on_invalid_workbook(spark, tmp_path, output):
    uploads = write_files(
        tmp_path / "uploads",
        {"sound.xlsx": VALID_WORKBOOK, "faulty.xlsx": INVALID_WORKBOOK},
    )
    with pytest.raises(ValidationError, match="faulty.xlsx.*quantity"):
        load_workbooks(spark, uploads, output, strict=True)
    assert not Path(output).exists()


@pytest.mark.parametrize("strict", [False, True])
def test_all_rejections_are_published_when_no_star_is_written(
    spark, tmp_path, output, caplog, strict
):
    uploads = write_files(
        tmp_path / "uploads", {f"{index}.xlsx": b"no workbook" for index in range(230)}
    )
    try:
        load_workbooks(spark, uploads, output, strict=strict)
        message = caplog.text
    except ValidationError as error:
        message = str(error)
    folder = re.search(r"all 230 rejections are published in (\S+)", message)[1]
    assert Publication(spark, folder).latest().read("RejectedWorkbooks").count() == 230
    assert not Path(output).exists()


def test_workbook_query_is_empty_when_all_workbooks_are_rejected(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, workbooks=[("faulty.xlsx", datetime(2024, 1, 7), INVALID_WORKBOOK)]
    )
    result_df = queries.workbooks_to_star_csv(spark, folder)
    assert result_df.isEmpty() and result_df.dtypes[0] == ("order_id", "string")


def test_star_from_sample_workbooks_matches_reference_sql(spark, data_dir):
    connection, _ = load_accepted_workbook_rows(data_dir)
    sql = get_sql_definitions()
    expected = connection.execute(
        f"FROM ({sql['sheet_rows_to_star']}) JOIN ({sql['build_dim_store']}) USING (store_id) "
        f"JOIN ({sql['build_dim_product']}) USING (product_id)"
    )
    assert_same_rows(
        queries.workbooks_to_star_csv(spark, data_dir), expected.fetchall()
    )


def test_load_table_reconciles_row_counts_and_is_idempotent(spark, output):
    raw_df = feed(spark, CORRECTIONS)
    with pytest.raises(ValidationError, match="quantity at late:5"):
        load_table(raw_df, output, strict=True)
    assert not Path(output).exists()

    first, second = (load_table(raw_df, output).version for _ in range(2))
    assert second.notes == {"rows_read": 5, "rows_quarantined": 1, "repaired_hours": 0}
    assert second.rows_written == {
        "FactSales": 4,
        "DimStore": 2,
        "DimProduct": 1,
        "DimDate": 3,
        "Quarantine": 1,
    }
    assert collect_sorted_rows(
        second.read("Quarantine"), "source_row", "failed_rule", "quantity"
    ) == [(5, "quantity", "-1")]
    assert_same_rows(second.read("FactSales"), first.read("FactSales"))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_readers_see_previous_version_when_a_table_write_fails(
    spark, output, file_format
):
    publish_star(
        make_star(spark, sample_fact_lines()[:2], STORES[:2]), output, file_format
    )
    star = make_star(spark, sample_fact_lines())
    failing_star = replace(
        star,
        products=star.products.withColumn(
            "product", raise_error("disk full").cast("string")
        ),
    )
    with pytest.raises(Exception, match="disk full"):
        publish_star(failing_star, output, file_format)
    published_star = read_published_star(spark, output)
    assert (published_star.fact.count(), published_star.stores.count()) == (2, 2)

    publish_star(star, output, file_format)
    assert_same_rows(read_published_star(spark, output).fact, star.fact)


def test_upsert_replaces_whole_orders_and_preserves_unaffected_partitions(
    spark, output
):
    before = publish_star(make_star(spark, sample_fact_lines()), output)
    after = incremental.upsert_orders(feed(spark, CORRECTIONS), output)

    assert after.folders("FactSales", ["2024-01"]) == before.folders(
        "FactSales", ["2024-01"]
    )
    assert_same_rows(
        after.read("FactSales").filter("order_id < 5"), sample_fact_lines()[:5]
    )
    assert collect_sorted_rows(
        after.read("FactSales").filter("order_id >= 5"),
        "order_id",
        "order_date",
        "store_id",
    ) == [
        *[(5, date(2024, 2, 29), "STR_002")] * 2,
        (6, date(2024, 3, 1), "STR_005"),
    ]
    assert collect_sorted_rows(after.read("OrderChanges")) == [
        (5, "replaced"),
        (6, "inserted"),
    ]
    assert collect_sorted_rows(after.read("Quarantine"), "order_id") == [(1,)]

    rerun = incremental.upsert_orders(feed(spark, CORRECTIONS), output)
    for table in ("FactSales", "DimStore", "DimProduct", "DimDate"):
        assert_same_rows(rerun.read(table), after.read(table))


def test_upsert_rejects_csv_target_and_invalid_input(spark, tmp_path):
    star = make_star(spark, sample_fact_lines())
    raw_df = feed(spark, CORRECTIONS)
    with pytest.raises(PublicationError, match="as Parquet"):
        incremental.upsert_orders(
            raw_df, publish_star(star, str(tmp_path / "csv"), "csv").root
        )
    folder = publish_star(star, str(tmp_path / "parquet")).root
    with pytest.raises(ValidationError, match="received_at"):
        incremental.upsert_orders(raw_df.drop("received_at"), folder)
    with pytest.raises(ValidationError, match="order ids"):
        incremental.upsert_orders(raw_df.withColumn("order_id", lit("W-1")), folder)


def test_summary_refresh_writes_only_affected_dates(spark, output):
    fact_df = make_star(spark, sample_fact_lines()).fact
    incremental.create_daily_summary(fact_df, output)
    for _ in range(2):
        refreshed = incremental.update_daily_summary(
            fact_df, feed(spark, CORRECTIONS), output
        )
        assert refreshed.rows_written["DailySales"] == 3
        assert collect_sorted_rows(
            refreshed.read("DailySales"), "order_date", "lines", "orders", "revenue"
        ) == [
            (date(2024, 1, 6), 2, 1, 14),
            (date(2024, 1, 8), 1, 1, 16),
            (date(2024, 2, 29), 4, 3, 50),
            (date(2024, 3, 1), 1, 1, 10),
        ]


def test_dashboard_refreshes_from_unversioned_csv_with_filters(spark, tmp_path, output):
    for name, table_df in (
        make_star(spark, sample_fact_lines(), STORES[:3]).tables().items()
    ):
        write_csv(table_df, f"{tmp_path}/{name}.csv")
    regions_df = make_df(spark, CITY_REGIONS, schema.CITY_REGIONS)
    pages = refresh_dashboard(
        spark, str(tmp_path), output, {"category": "Coffee"}, regions_df
    )

    assert collect_sorted_rows(
        pages.read("Cards"), "revenue", "orders", "stores", "top_store"
    ) == [(38, 3, 2, "Harbour")]
    by_region_df = pages.read("StoreGeography").filter("visual = 'region'")
    assert collect_sorted_rows(by_region_df, "member", "revenue") == [
        ("Central", 26),
        (None, 12),
    ]
    assert collect_sorted_rows(
        pages.read("UnknownKeys").filter("dimension = 'store'"), "key_value"
    ) == [("STR_004",)]
    assert {
        "PerformanceSummary",
        "ProductInsights",
        "CustomerInsights",
    } < pages.tables.keys()


def test_dashboard_rejects_missing_export_and_duplicate_key(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="FactSales.csv"):
        refresh_dashboard(spark, str(tmp_path), output)
    export = publish_star(
        make_star(spark, sample_fact_lines(), [*STORES, STORES[0]]),
        str(tmp_path / "export"),
        "csv",
    )
    with pytest.raises(IntegrityError, match="STR_001 is repeated"):
        refresh_dashboard(spark, export.root, output)
    assert not Path(output).exists()


def test_dashboard_rejects_export_corrupted_after_publishing(spark, tmp_path, output):
    export = publish_star(
        make_star(spark, [make_fact_line()]), str(tmp_path / "export"), "csv"
    )
    (folder,) = export.folders("DimStore")
    Path(folder, "added.csv").write_text(
        'StoreID,Store,City\nSTR_009,Kiosk,"Westby\nSTR_010,Pier,Westby\n'
    )
    with pytest.raises(ValidationError, match="added.csv: unclosed"):
        refresh_dashboard(spark, export.root, output)


def test_pointer_file_references_latest_complete_export(spark, output):
    star = make_star(spark, sample_fact_lines())
    publish_star(make_star(spark, sample_fact_lines()[:2]), output, "csv")
    second = publish_star(star, output, "csv")
    failing_star = replace(
        star,
        dates=star.fact.select(
            raise_error("disk full").cast("date").alias("order_date")
        ),
    )
    with pytest.raises(Exception, match="disk full"):
        publish_star(failing_star, output, "csv")
    with Path(output, "current.csv").open() as pointer_file:
        folders_by_table = {
            row["Table"]: [f"{output}/{row['Folder']}"]
            for row in csv.DictReader(pointer_file)
        }
    assert folders_by_table == {name: second.folders(name) for name in star.tables()}


def test_failed_refresh_preserves_previous_version(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        fact_sales=[make_fact_line()] * 2,
        dim_store=[("STR_001", "A\nB", "Nowhere")],
        dim_product=PRODUCTS[:1],
        city_regions=CITY_REGIONS,
        sheet_rows=[make_raw_row()],
    )
    line = (
        "1,2024-01-06,08:15:00,8,STR_001,PRD_0001,2,5.00,0.00,10.00,6.00,4.00,Cash,New"
    )
    tables = {
        "FactSales": ([line] * 2, [line]),
        "DimStore": (['STR_001,"A\nB",Nowhere'], ["STR_001,Harbour,Midham"]),
        "DimProduct": (
            ["PRD_0001,Bagel,Bakery,Small"],
            ["PRD_0001,Latte,Coffee,Large"],
        ),
        "DimDate": ([], ["2024-01-06,2024,1,Jan,6,Saturday"]),
        "DimLocation": (["Nowhere,,"], ["Midham,Plain,Central"]),
    }
    expected = [
        (stage, name, len(records), sum(map(len, records)))
        for name, (first, second) in tables.items()
        for stage, records in (("first", first), ("second", second), ("failed", second))
    ]
    assert_same_rows(queries.refresh_dashboard_source(spark, folder), expected)
