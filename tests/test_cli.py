"""In-process tests for the CLI commands. The invalid workbook is synthetic test data."""

from pathlib import Path

import pytest

from tests.support import (
    CITY_REGIONS,
    feed,
    make_df,
    make_raw_row,
    collect_sorted_rows,
    sample_fact_lines,
    make_star,
)
from tests.workbook_files import HEADERS, make_sheet_row, workbook, write_files
from tillstar import schema
from tillstar.cli import main
from tillstar.plans.publish import publish_star
from tillstar.sources.publication import Publication


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def published(spark, tmp_path):
    return (
        lambda folder, table: Publication(spark, f"{tmp_path}/{folder}")
        .latest()
        .read(table)
    )


def test_workbook_to_dashboard_end_to_end(run, published, tmp_path, capsys):
    rows = [
        make_sheet_row(),
        make_sheet_row(order_date="2024-02-01"),
        make_sheet_row(order_date="2024-02-01", city="Eastby"),
    ]
    write_files(tmp_path, {"sales[final].xlsx": workbook([HEADERS, *rows], "Lines")})
    assert run("load-workbooks @sales[final].xlsx @star --sheet Lines --strict") == 0
    assert run("check @star") == 0
    assert (
        run("dashboard @star @pages --from 2024-02-01 --only city Midham Westby") == 0
    )
    assert collect_sorted_rows(published("pages", "Cards"), "revenue") == [(10,)]

    assert run("tables @star") == 0
    folders = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert any(Path(folders["FactSales"]).glob("*.csv"))
    assert main(["load-fact-csv", folders["FactSales"], f"{tmp_path}/reloaded"]) == 0
    assert published("reloaded", "FactSales").count() == 3


def test_load_upsert_and_export_end_to_end(spark, run, tmp_path):
    feed(spark, [make_raw_row(2), make_raw_row(3, order_id=2)]).write.parquet(
        f"{tmp_path}/first"
    )
    feed(spark, [make_raw_row(2, revenue="7")]).write.parquet(f"{tmp_path}/correction")
    make_df(spark, CITY_REGIONS, schema.CITY_REGIONS).write.parquet(
        f"{tmp_path}/regions"
    )
    assert run("load-table @first @star") == 0
    assert run("upsert @correction @star") == 0
    assert run("changes @star --save @changes") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/changes")) == [
        ("2024-01", 2, 2, 20, 17)
    ]
    assert run("export @star @csv --regions @regions") == 0
    assert (
        run(
            "summary @csv --measures revenue orders --by region --only is_weekend true --save @summary"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/summary")) == [
        ("Central", 17, 2)
    ]


def test_stream_processes_available_data_and_exits(spark, run, published, tmp_path):
    feed(spark, [make_raw_row(2), make_raw_row(3, store=None)]).write.parquet(
        f"{tmp_path}/inbox/monday"
    )
    assert run("stream feed-health @inbox @health") == 0
    assert collect_sorted_rows(
        published("health", "FeedHealth"), "row_count", "worst_rule"
    ) == [(2, "store")]


def test_named_query_prints_results(run, data_dir, capsys):
    assert run(f"query kpi_summary {data_dir}") == 0
    assert "margin" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("load-workbooks @nowhere @out", "No such file"),
        ("load-workbooks @faulty.xlsx @out", "could be loaded"),
        ("check @star", "unmapped"),
        ("changes @star --since 7", "no version 7"),
        ("tables @", "Nothing is published"),
        ("stream region-cards @ @out", "need --star"),
        ("summary @star --measures revenue --by planet", "no attribute 'planet'"),
    ],
)
def test_invalid_input_returns_exit_code_one_and_logs_error(
    spark, run, tmp_path, caplog, command, complaint
):
    write_files(
        tmp_path, {"faulty.xlsx": workbook([HEADERS, make_sheet_row(quantity=-1)])}
    )
    publish_star(make_star(spark, sample_fact_lines()), f"{tmp_path}/star")
    assert run(command) == 1
    assert complaint in caplog.text
