"""Test measure semantics under groupings, slicers and saved selections."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support import (
    CITY_REGIONS,
    assert_same_rows,
    make_fact_line,
    make_df,
    collect_sorted_rows,
    sample_fact_lines,
    make_star,
)
from tillstar import schema
from tillstar.model.measures import MEASURES
from tillstar.model.selections import SLICERS, summarize_selections, top_stores
from tillstar.model.star import Between
from tillstar.model.summary import cube, rollup, summarize
from tillstar.reports import traffic, trends, visuals


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark, sample_fact_lines()).located(
        make_df(spark, CITY_REGIONS, schema.CITY_REGIONS)
    )


def assert_measures(star, **expected):
    assert_same_rows(summarize(star, list(expected)), [expected])


def test_measures_match_expected_values_for_sample_lines(star):
    assert_measures(
        star,
        revenue=60,
        profit=17,
        units=15,
        orders=5,
        customers=5,
        retained=3,
        acquired=2,
        stores=4,
    )
    assert_measures(
        star,
        aov=12,
        average_price=4,
        average_spend=10,
        purchase_frequency=1.2,
        retention=0.6,
    )
    assert_measures(star, new_share=14 / 60, returning_share=46 / 60, margin=17 / 60)


def test_top_store_groups_by_name_and_sums_ties(star):
    assert_measures(star, stores=4, top_store="Harbour", top_store_sales=60)
    assert_same_rows(
        summarize(star, ["top_store"], ["region"]),
        [("Central", "Harbour"), ("West", "Station")],
    )


def test_ratios_default_to_zero_for_store_without_sales(star):
    assert_measures(
        star.sliced(store="Airport"),
        revenue=0,
        average_price=0,
        margin=0,
        returning_share=0,
    )


def test_empty_selection_returns_totals_row_but_no_groups(star):
    empty_star = star.sliced(category=[])
    assert_measures(
        empty_star,
        revenue=None,
        average_spend=None,
        orders=0,
        aov=0,
        purchase_frequency=1,
        stores=0,
    )
    assert_measures(empty_star, stores=0, top_store=None, top_store_sales=None)
    assert summarize(empty_star, MEASURES, ["city"]).isEmpty()


def test_segment_measure_overrides_customer_type_slicer(star):
    assert_measures(
        star.sliced(customer_type="Returning"),
        revenue=46,
        new_share=14 / 46,
        returning_share=1,
    )
    assert_measures(
        star.sliced(customer_type="Returning", store="Station"),
        revenue=30,
        new_share=None,
    )


def test_segment_measure_overrides_customer_type_grouping(star):
    assert_same_rows(
        rollup(
            star.sliced(store="Harbour"),
            ["revenue", "new_revenue"],
            {"segment": "customer_type"},
        ),
        [
            ("total", None, 30, 14),
            ("segment", "New", 14, 14),
            ("segment", "Returning", 16, 14),
        ],
    )


def test_slicers_can_be_combined_replaced_and_cleared(star):
    central = star.sliced(region="Central", order_date=Between(high=date(2024, 1, 8)))
    assert_measures(central, revenue=30)
    assert_measures(
        central.sliced(order_date=Between(low=date(2024, 1, 8))), revenue=28
    )
    assert_measures(
        central.sliced(order_date=None, weekday=["Saturday", "Thursday"]), revenue=26
    )


def test_subtotals_count_distinct_orders(star):
    expected = [(0, "Bakery", 2), (0, "Coffee", 3), (0, "Tea", 1), (1, None, 5)]
    assert collect_sorted_rows(cube(star, ["orders"], ["category"])) == expected
    string_id_star = star.with_attributes(order_id=concat(lit("W-"), "order_id"))
    assert (
        collect_sorted_rows(cube(string_id_star, ["orders"], ["category"])) == expected
    )


def test_monthly_trend_separates_same_month_in_different_years(star):
    trend_df = visuals.monthly_trend(star.sliced(sales_month=["2024-01", "2025-01"]))
    assert trend_df.collect() == [("2024-01", 30, 11), ("2025-01", 0, 0)]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_reused_order_id_counts_once_per_trailing_window(spark, id_type):
    days_by_order = {1: [1, 2, 3], 2: [1, 4], 3: [1, 5], 4: [1, 6, 9], 70: [2, 2, 7, 8]}
    lines = [
        make_fact_line(order, date(2024, 1, day))
        for order, days in days_by_order.items()
        for day in days
    ]
    star = make_star(
        spark, [*lines, make_fact_line(2, "2024-01-03", store_id="elsewhere")]
    )
    sales_df = trends.compute_trailing_store_sales(
        star.with_attributes(order_id=col("order_id").cast(id_type)), 2, 4
    )
    assert collect_sorted_rows(
        sales_df.filter("store_id != 'elsewhere'"), "order_date", "orders_4d"
    ) == [
        (
            date(2024, 1, end),
            sum(
                any(end - 4 < day <= end for day in days)
                for days in days_by_order.values()
            ),
        )
        for end in range(1, 10)
    ]


def test_peak_windows_include_ties(star):
    chain_peaks_df = traffic.find_peak_windows(star).filter("store_id IS NULL")
    assert collect_sorted_rows(chain_peaks_df, "start_hour", "end_hour", "orders") == [
        (12, 15, 3),
        (13, 16, 3),
    ]


def test_time_bands_are_configurable(star):
    sales_df = traffic.summarize_sales_by_time_band(
        star.sliced(category="Coffee"), {"lunch": (12, 15)}, otherwise="other"
    )
    assert collect_sorted_rows(sales_df, "time_band", "revenue") == [
        ("lunch", 28),
        ("other", 10),
    ]


def test_summarize_rejects_unknown_measures_and_attributes(star):
    with pytest.raises(ValueError, match="turnover"):
        summarize(star, ["turnover"])
    with pytest.raises(ValueError, match="planet"):
        summarize(star, ["revenue"], ["planet"])


def test_selections_can_span_multiple_bitsets(spark, star):
    rng = random.Random(6)
    lines = star.lines(*SLICERS).collect()

    def make_selection(number: int) -> dict:
        filters = {
            column: [line[name] for line in rng.sample(lines, 2)]
            for name, column in SLICERS.items()
        }
        bounds = {
            bound: date(2024, 1, 5) + timedelta(rng.randrange(60))
            for bound in ("date_from", "date_to")
        }
        return {
            "selection_id": 1000 * number,
            **dict(rng.sample(sorted((filters | bounds).items()), 2)),
        }

    def matches(sel: dict, line) -> bool:
        matches_slicers = all(
            line[name] in sel[column]
            for name, column in SLICERS.items()
            if column in sel
        )
        return matches_slicers and sel.get(
            "date_from", date.min
        ) <= line.order_date <= sel.get("date_to", date.max)

    selections = [make_selection(number) for number in range(-50, 100)]
    matched = {
        sel["selection_id"]: [line for line in lines if matches(sel, line)]
        for sel in selections
    }
    selections_df = make_df(spark, selections, schema.SLICER_SELECTIONS)
    assert_same_rows(
        summarize_selections(star, selections_df, ["lines", "orders", "stores"]),
        [
            (
                selection_id,
                len(rows),
                len({row.order_id for row in rows}),
                len({row.store_id for row in rows}),
            )
            for selection_id, rows in matched.items()
        ],
    )
    assert {
        row.selection_id for row in top_stores(star, selections_df).collect()
    } == set(filter(matched.get, matched))
