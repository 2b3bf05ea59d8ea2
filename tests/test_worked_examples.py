"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from tests.support import (
    CITY_REGIONS,
    PRODUCTS,
    STORES,
    assert_same_rows,
    make_fact_line,
    make_raw_row,
    collect_sorted_rows,
    sample_fact_lines,
    make_star,
    write_data_folder,
)
from tillstar.catalog import get_named_queries
from tillstar.insights.forecasts import forecast_monthly_store_revenue

BAGEL = "PRD_0001"
TEA = "PRD_0002"
LATTE = "PRD_0003"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, lines: list[dict] | None = None, **tables: list):
        input_tables = {
            "dim_store": STORES,
            "dim_product": PRODUCTS,
            "city_regions": CITY_REGIONS,
        } | tables
        data_dir = write_data_folder(
            tmp_path,
            fact_sales=sample_fact_lines() if lines is None else lines,
            **input_tables,
        )
        return get_named_queries()[name](spark, data_dir)

    return run_query


def test_revenue_lead_breaks_ties_by_name_and_has_null_ratio_for_zero_denominator(run):
    assert collect_sorted_rows(
        run("revenue_lead_over_next").filter("level = 'store'").drop("level")
    ) == [
        ("Airport", 3, 0, None, None, None),
        ("Harbour", 1, 30, "Station", 0, 1.0),
        ("Station", 2, 30, "Airport", 30, None),
    ]


def test_unknown_stores_are_not_ranked(run):
    outlets_df = run(
        "top_outlets",
        [*sample_fact_lines(), make_fact_line(store_id="unknown", revenue=99)],
    )
    assert collect_sorted_rows(outlets_df) == [
        ("Airport", 0, 3),
        ("Harbour", 30, 1),
        ("Station", 30, 2),
        (None, 99, None),
    ]


def test_best_seller_previous_rank_uses_only_previous_calendar_month(run):
    assert collect_sorted_rows(run("best_selling_products")) == [
        ("2024-01", 1, "Latte", 6, 26, None),
        ("2024-01", 2, "Bagel", 1, 4, None),
        ("2024-02", 1, "Green Tea", 5, 18, None),
        ("2024-02", 2, "Latte", 3, 12, 1),
        ("2025-01", 1, "Bagel", 0, 0, None),
    ]


def test_top_products_include_ties_for_third_rank(run):
    revenues = {"a": 5, "b": 3, "c": 2, "d": 2, "e": -2, "unknown": 50}
    lines = [
        make_fact_line(product_id=name, revenue=revenue)
        for name, revenue in revenues.items()
    ]
    top_df = run(
        "top_products_per_store",
        lines,
        dim_product=[(name, name, "Tea", "Small") for name in "abcde"],
    )
    assert_same_rows(
        top_df.drop("store_id"),
        [("a", 5, 1, 0.5), ("b", 3, 2, 0.3), ("c", 2, 3, 0.2), ("d", 2, 3, 0.2)],
    )


def test_high_revenue_low_profit_product_has_rank_gap(run):
    sales = [(LATTE, 20, -1), (TEA, 20, 5), (BAGEL, 0, 2)]
    lines = [
        make_fact_line(product_id=product, revenue=revenue, profit=profit)
        for product, revenue, profit in sales
    ]
    assert_same_rows(
        run("top_profit_products", lines),
        [
            ("Latte", 20, -1, -0.05, 1, 3, 2),
            ("Green Tea", 20, 5, 0.25, 1, 1, 0),
            ("Bagel", 0, 2, 0.0, 3, 2, -1),
        ],
    )


def test_single_member_of_geo_level_is_both_best_and_worst(run):
    lines = [
        make_fact_line(),
        make_fact_line(store_id="STR_004", revenue=3),
        make_fact_line(store_id="unknown", revenue=99),
    ]
    assert collect_sorted_rows(
        run("geo_best_worst", lines).filter("level != 'province'")
    ) == [
        ("city", "best", "Midham", 10),
        ("city", "worst", "Northam", 3),
        ("region", "best", "Central", 13),
        ("region", "worst", "Central", 13),
    ]


def test_next_abc_class_starts_after_exactly_80_or_95_percent_cumulative_share(run):
    lines = [
        make_fact_line(product_id=name, revenue=revenue)
        for name, revenue in zip("abcde", (40, 40, 15, 5, 0))
    ]
    classes_df = run("product_abc_classes", lines).select(
        "product_id", "place", "cumulative_share", "abc_class"
    )
    assert_same_rows(
        classes_df,
        [
            ("a", 1, 0.4, "A"),
            ("b", 2, 0.8, "A"),
            ("c", 3, 0.95, "B"),
            ("d", 4, 1.0, "C"),
        ],
    )


def test_date_rollup_counts_multi_day_order_once_per_month(run):
    rollup_df = run(
        "date_rollup",
        [make_fact_line(), make_fact_line(order_date="2024-01-07", revenue=-10)],
    )
    assert_same_rows(
        rollup_df.select("level", "day_of_month", "orders", "aov", "margin"),
        [
            *[
                (level, None, 1, 0.0, 0.0)
                for level in ("total", "year", "quarter", "month")
            ],
            ("day", 6, 1, 10.0, 0.4),
            ("day", 7, 1, -10.0, -0.4),
        ],
    )


def test_product_rollup_computes_share_of_parent_level(run):
    lines = [
        make_fact_line(),
        make_fact_line(product_id="PRD_0004", revenue=30),
        make_fact_line(product_id="unknown", quantity=0),
    ]
    assert_same_rows(
        run("product_rollup", lines).select(
            "level", "category", "product_size", "average_price", "parent_share"
        ),
        [
            ("total", None, None, 12.5, None),
            ("category", "Coffee", None, 10.0, 0.8),
            ("product", "Coffee", None, 10.0, 1.0),
            ("size", "Coffee", "Large", 5.0, 0.25),
            ("size", "Coffee", "Small", 15.0, 0.75),
            ("category", None, None, 0.0, 0.2),
            *[(level, None, None, 0.0, 1.0) for level in ("product", "size")],
        ],
    )


def test_geo_rollup_counts_multi_city_order_once_per_region(run):
    rollup_df = run(
        "geo_rollup",
        [
            make_fact_line(),
            make_fact_line(store_id="STR_004"),
            make_fact_line(2, store_id="unknown"),
        ],
    )
    assert_same_rows(
        rollup_df.filter("level != 'province'").select(
            "level", "region", "city", "stores", "orders", "revenue"
        ),
        [
            ("total", None, None, 3, 2, 30),
            ("region", "Central", None, 2, 1, 20),
            *[("city", "Central", city, 1, 1, 10) for city in ("Midham", "Northam")],
            *[(level, None, None, 1, 1, 10) for level in ("region", "city")],
        ],
    )


def test_order_with_two_customer_types_counts_in_both_segments(run):
    new_customer_lines = [
        make_fact_line(discount="0.1"),
        make_fact_line(product_id=BAGEL),
    ]
    segments_df = run(
        "segment_behavior",
        [
            *new_customer_lines,
            make_fact_line(customer_type="NEW", product_id="unknown", revenue=0),
        ],
    )
    expected = [
        ("New", 1, 20, 20.0, 10.0, 2.0, 0.4, 0.5, "Bakery"),
        ("NEW", 1, 0, 0.0, 0.0, 1.0, 0.0, 0.0, None),
    ]
    assert_same_rows(segments_df, expected)


def test_unit_lift_is_null_without_undiscounted_units_in_category(run):
    lines = [
        make_fact_line(),
        make_fact_line(discount=1, quantity=3, profit=-1),
        make_fact_line(product_id=TEA, discount=1),
    ]
    lifts = collect_sorted_rows(
        run("discount_profitability", lines),
        "category",
        "discount",
        "loss_lines",
        "unit_lift",
    )
    assert lifts == [("Coffee", 0, 0, 1.0), ("Coffee", 1, 1, 1.5), ("Tea", 1, 0, None)]


def test_order_value_percentiles_are_not_interpolated(run):
    lines = [
        *(make_fact_line(order_id, revenue=order_id) for order_id in range(1, 11)),
        make_fact_line(10, revenue=45),
    ]
    assert collect_sorted_rows(run("order_value_percentiles", lines)) == [
        ("STR_002", 10, 10.0, 3, 5, 9, 55, 55)
    ]


def test_trend_drivers_report_negative_change_when_category_stops_selling(run):
    lines = [
        make_fact_line(),
        make_fact_line(product_id=TEA, revenue=30),
        make_fact_line(order_date="2024-02-01", revenue=12),
    ]
    assert collect_sorted_rows(
        run("trend_drivers", lines)
        .filter("driver = 'category'")
        .drop("driver", "profit")
    ) == [
        ("Coffee", "2024-01", 10, 0.25, None),
        ("Coffee", "2024-02", 12, 1.0, 2),
        ("Tea", "2024-01", 30, 0.75, None),
        ("Tea", "2024-02", 0, 0.0, -30),
    ]


def test_missing_months_are_zero_filled_and_ytd_resets_each_year(run):
    sales = {"2023-12-01": 10, "2024-01-01": 5, "2024-12-01": 20}
    monthly_df = run(
        "monthly_time_intelligence",
        [make_fact_line(order_date=day, revenue=sales[day]) for day in sales],
    )
    first, second, *zero_filled, last = collect_sorted_rows(monthly_df.drop("city"))
    assert first == ("2023-12", 10, None, None, 10, None, None) and second == (
        "2024-01",
        5,
        10,
        None,
        5,
        0.5,
        None,
    )
    assert len(zero_filled) == 10 and last == ("2024-12", 20, 0, 10, 25, None, 2.0)


def test_growth_is_split_into_comparable_gained_and_lost_stores(run):
    sales = [
        ("STR_002", 2023, 10),
        ("STR_002", 2024, 15),
        ("STR_004", 2024, 7),
        ("STR_001", 2023, 3),
    ]
    lines = [
        make_fact_line(1, f"{year}-01-06", store_id=store, revenue=revenue)
        for store, year, revenue in sales
    ]
    growth = collect_sorted_rows(run("same_store_growth", lines))
    assert growth == [
        ("2024-01", "Central", 1, 15, 10, 7, 0, 1.5),
        ("2024-01", "West", 0, 0, 0, 0, 3, None),
    ]


def test_price_volume_bridge_separates_volume_and_price_effects(run):
    lines = [
        make_fact_line(order_date="2023-01-06"),
        make_fact_line(quantity=3, revenue=18),
        make_fact_line(product_id=TEA),
    ]
    bridge_df = run("price_volume_bridge", lines)
    assert_same_rows(
        bridge_df,
        [
            ("Coffee", 10, 18, 15.0, 0, 0, 1.5, 1.2),
            ("Tea", 0, 0, 0.0, 0, 10, None, None),
        ],
    )


def test_store_anomalies_require_56_days_of_history_and_deviation_above_threshold(run):
    start_date = date(2024, 1, 1)
    orders_by_day = {0: 1, 55: 9, 56: 5, 57: 4}
    lines = [
        make_fact_line(order_id, start_date + timedelta(day))
        for day in orders_by_day
        for order_id in range(orders_by_day[day])
    ]
    assert collect_sorted_rows(run("unusual_store_days", lines)) == [
        ("STR_002", start_date + timedelta(56), 5, 0.0, "high")
    ]


def test_all_chain_wide_windows_tie_for_peak_on_empty_input(run):
    assert_same_rows(
        run("peak_order_window", []),
        [(None, start, start + 3, 0, 0.0) for start in range(22)],
    )


def test_frequent_itemsets_require_at_least_five_baskets(run):
    baskets = (
        [[LATTE, "PRD_0004", BAGEL, TEA]] * 4
        + [[LATTE, BAGEL]]
        + [[TEA]] * 5
        + [["unknown"]]
    )
    lines = [
        make_fact_line(order_id, product_id=product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    assert collect_sorted_rows(run("frequent_product_sets", lines)) == [
        ("Bagel | Latte", 2, 5, 0.5)
    ]


def test_spellings_within_edit_distance_one_are_grouped_transitively(run):
    rows = [
        make_raw_row(index, product=name)
        for index, name in enumerate(["Latte", " Latte", "LATE", "Lat", "Tea", " "])
    ]
    groups = collect_sorted_rows(run("product_spelling_groups", sheet_rows=rows))
    assert groups == [
        ("LATE", 1, "Latte", 3),
        ("Lat", 1, "Latte", 3),
        ("Latte", 2, "Latte", 3),
        ("Tea", 1, "Tea", 1),
    ]


def test_new_store_causes_surrogate_key_drift_for_stores_sorted_after_it(run):
    assert collect_sorted_rows(
        run("surrogate_key_drift", sheet_rows=[make_raw_row(store="Kiosk")])
    ) == [
        ("store", "STR_003", "STR_004", "Station", "Kiosk", 1),
        ("store", "STR_004", "STR_005", "Station", "Station", 1),
    ]


def test_column_profile_distinguishes_null_blank_and_padded_values(run):
    rows = [
        make_raw_row(index, cost=value)
        for index, value in enumerate([None, " ", "6", "6", "\t6", "$6.00"])
    ]
    profile_df = run("profile_source_columns", sheet_rows=rows).filter(
        "column_name = 'cost'"
    )
    assert collect_sorted_rows(profile_df) == [("cost", 6, 1, 1, 1, 3, 4, 5)]


def test_grain_profile_counts_orders_spanning_multiple_files_or_stores(run):
    overrides = [
        {},
        {"source_file": "b"},
        {"order_id": 2},
        {"order_id": 2, "store": "Annex"},
        {"order_id": 3},
    ]
    rows = [
        make_raw_row(index, **row)
        for index, row in enumerate([*overrides, {"order_id": None}])
    ]
    assert collect_sorted_rows(run("profile_order_grain", sheet_rows=rows)) == [
        (1, 1, 0, 0, 0),
        (2, 2, 1, 1, 1),
    ]


def test_forecast_uses_oldest_of_forty_months_and_publishes_scores(spark, output):
    def run_forecast(early_revenue: int):
        months = [date(2020 + month // 12, month % 12 + 1, 1) for month in range(40)]
        store_lines = [
            make_fact_line(1, day, revenue=early_revenue if day < months[6] else 10)
            for day in months
        ]
        return forecast_monthly_store_revenue(
            make_star(
                spark,
                [
                    *store_lines,
                    *(make_fact_line(2, day, store_id="STR_001") for day in months),
                ],
            )
        )

    baseline = run_forecast(10)
    high_early_revenue = run_forecast(1000)
    assert all(
        row.forecast_revenue > 10.1
        for row in high_early_revenue.rows.filter("store_id = 'STR_002'").collect()
    )
    scores = baseline.publish(output).read("Scores").first().asDict()
    assert scores == baseline.scores and scores["forecast_mae"] == pytest.approx(
        0, abs=1e-9
    )
