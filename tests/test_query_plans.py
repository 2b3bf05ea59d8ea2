"""Check physical plans for performance regressions that small test tables would not reveal."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import assert_matches_sql
from tests.workbook_files import HEADERS, make_sheet_row, workbook, write_files
from tillstar.catalog import get_named_queries, get_sql_definitions
from tillstar.model import selections, tallying
from tillstar.model.star import Between, read_star
from tillstar.model.summary import summarize
from tillstar.operators.ranking import top_with_ties
from tillstar.quality.cleaning import validate_rows, valid_lines
from tillstar.quality.free_form import recover_dates_and_times
from tillstar.reports import visuals
from tillstar.sources.files import read_files
from tillstar.sources.scratch import stored
from tillstar.sources.tables import read_table
from tillstar.sources.workbooks import validate_structure, scan_sheets

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def star(spark, data_dir):
    return read_star(spark, data_dir, with_locations=True)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_unused_dimensions_and_columns_are_pruned(star, explain):
    plan = explain(visuals.category_revenue(star))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "product_id:string,category:string",
        "product_id:string,revenue:decimal(18,2)",
    ]


def test_slicer_filters_are_pushed_down_to_scans(star, explain):
    sliced = star.sliced(
        order_date=Between(low="2020-01-01"),
        payment_method=["Cash", "Debit Card"],
        city="Westby",
    )
    pushed = " ".join(
        re.findall(r"PushedFilters: .*", explain(visuals.performance_cards(sliced)))
    )
    assert all(
        part in pushed
        for part in (
            "OrEqual(order_date,2020-01-01)",
            "In(payment_method",
            "(city,Westby)",
        )
    )


def test_multiple_order_counts_use_single_scan_without_expand(star, explain):
    plan = explain(visuals.customer_cards(star))
    assert plan.count("ReadSchema") == 1 and "Expand" not in plan


@pytest.mark.parametrize("measures", [["revenue"], ["revenue", "orders"]])
def test_fact_is_aggregated_before_store_join(star, explain, measures):
    plan = explain(summarize(star, measures, ["region"]), "simple")
    plan_above_fact_scan = plan[: plan.index("FileScan")]
    assert "partial_sum" in plan_above_fact_scan[plan_above_fact_scan.rindex("Join") :]


def test_saved_selections_are_matched_once_and_aggregated_before_explode(
    spark, data_dir, explain, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        selections, "stored", lambda df: plans.append(explain(df)) or stored(df)
    )
    result_plan = explain(get_named_queries()["measures_by_selection"](spark, data_dir))
    (fact_scan_plan,) = [plan for plan in plans if "fact_sales" in plan]
    assert "Generate" not in fact_scan_plan and "fact_sales" not in result_plan


def test_cube_shuffle_partitions_scale_with_row_count(
    spark, data_dir, star, written_plans, monkeypatch
):
    monkeypatch.setattr(
        tallying, "_ROWS_PER_TASK", star.fact.count() // 11, raising=False
    )
    assert_matches_sql(
        get_named_queries()["slicer_cube"](spark, data_dir),
        get_sql_definitions()["slicer_cube"],
        data_dir,
    )
    shuffles = re.findall(
        r"hashpartitioning\(order_id.*?, (\d+)\), (\w+)", "\n".join(written_plans)
    )
    assert shuffles and all(
        int(partitions) >= 11 and origin == "REPARTITION_BY_NUM"
        for partitions, origin in shuffles
    )


def test_top_n_avoids_full_sort(star, explain):
    assert "TakeOrderedAndProject" in explain(visuals.top_outlets(star, top=5))
    assert "WindowGroupLimit" in explain(
        top_with_ties(summarize(star, ["revenue"], ["store"]), "revenue")
    )


@pytest.mark.parametrize(
    "name",
    [
        "geo_rollup",
        "page_store_geography",
        "measures_by_selection",
        "sheet_rows_to_star",
    ],
)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, data_dir, configure, explain, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = get_named_queries()[name](spark, data_dir)
    assert not re.search("Broadcast|Cartesian", explain(result_df))
    assert_matches_sql(result_df, get_sql_definitions()[name], data_dir)


def test_skewed_store_join_is_split_without_session_opt_in(
    spark, star, configure, explain
):
    spark.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    store_id = when(col("order_id") % 3 == 0, "STR_001").otherwise(
        col("order_id").cast("string")
    )
    skewed_star = replace(
        star, fact=star.fact.withColumn("store_id", store_id).repartition(8)
    )
    cities_df = skewed_star.lines("city").groupBy("city").agg(F.max("order_id"))
    cities_df.collect()
    assert "skew=true" in explain(cities_df, "simple")


def test_cleaning_uses_no_shuffle_or_python_udfs(spark, data_dir, explain):
    plan = explain(valid_lines(read_table(spark, data_dir, "sheet_rows")))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_file_check_does_not_read_file_content(spark, tmp_path, explain):
    plan = explain(
        validate_structure(read_files(spark, write_files(tmp_path, {"a.xlsx": b"x"})))
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "",
        "content:binary",
    ]


def test_parser_codegen_stays_below_jit_method_limit(
    spark, data_dir, tmp_path, configure, explain
):
    configure({"spark.sql.adaptive.enabled": "false"})
    raw_df = read_table(spark, data_dir, "sheet_rows")
    files_df = read_files(
        spark, write_files(tmp_path, {"a.xlsx": workbook([HEADERS, make_sheet_row()])})
    )
    parsed_dfs = {
        "valid lines": valid_lines(raw_df),
        "judged rows": validate_rows(raw_df, with_raw_cells=True),
        "free form": recover_dates_and_times(raw_df),
        "workbooks": validate_rows(scan_sheets(files_df).rows),
    }
    for name, df in parsed_dfs.items():
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT, name
