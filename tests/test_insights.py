"""Test estimates and models against exact results where available, otherwise on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.awkward_data import write_edge_case_data
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_fact_line,
    collect_sorted_rows,
    make_star,
    write_data_folder,
)
from tillstar.catalog import get_named_queries, get_sql_definitions
from tillstar.concurrency import map_concurrently
from tillstar.insights import baskets, estimates, forecasts, queries, stores
from tillstar.insights.demand_index import demand_index
from tillstar.insights.discount_response import estimate_discount_effects
from tillstar.insights.retention import FEATURES, predict_returning
from tillstar.model.star import read_star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return read_star(spark, data_dir)


@pytest.fixture(scope="module")
def lines(data_dir) -> pd.DataFrame:
    sql = "SELECT *, strftime(order_date, '%Y-%m') AS month FROM fact_sales LEFT JOIN dim_product USING (product_id)"
    return connect_duckdb(data_dir).execute(sql).df()


def override_values_from_date(star, start_date: date, **values):
    """Return the star with the given column values overridden on or after `start_date`."""
    in_range = col("order_date") >= start_date
    return star.with_attributes(
        **{
            name: when(in_range, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def compute_line_shares(lines: pd.DataFrame, attribute: str) -> pd.DataFrame:
    counts = pd.crosstab(lines.store_id, lines[attribute])
    return counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 50]


def test_approximate_order_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).execute("""
        SELECT ['month_category', 'month', 'category', 'total'][grouping(sales_month, category) + 1],
            sales_month, category, count(*), count(DISTINCT order_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS sales_month FROM fact_sales)
        LEFT JOIN dim_product USING (product_id)
        GROUP BY CUBE (sales_month, category)
        """)
    expected = {row[:-1]: row[-1] for row in exact.fetchall()}
    estimated = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(queries.approx_orders_rollup(spark, data_dir))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_approximate_percentiles_are_within_rank_tolerance(star, data_dir):
    values_by_month = defaultdict(list)
    sql = "SELECT strftime(min(order_date), '%Y-%m'), sum(revenue) FROM fact_sales GROUP BY order_id ORDER BY 2"
    for month, value in connect_duckdb(data_dir).execute(sql).fetchall():
        values_by_month[month].append(value)
        values_by_month[None].append(value)
    quantiles = estimates.order_value_quantiles(star).collect()
    assert len(quantiles) == 6 * len(values_by_month)
    for month, percent, order_count, value in quantiles:
        min_rank = bisect_left(values_by_month[month], value) + 1
        max_rank = bisect_right(values_by_month[month], value)
        tolerance = 0.005 * order_count + 1
        assert order_count == len(values_by_month[month]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= order_count * percent / 100 <= max_rank + tolerance
        )


def test_sampling_keeps_whole_orders_and_is_unbiased_and_deterministic(star, lines):
    sampled = Counter(
        row.order_id for row in estimates.sample_orders(star.fact).collect()
    )
    assert sampled == Counter(lines.order_id[lines.order_id.isin(sampled)])
    for attribute in ("month", "payment_method"):
        for orders in lines.groupby(attribute).order_id.agg(set):
            assert (
                abs(len(orders & sampled.keys()) - len(orders) / 10)
                <= 1.5 * math.sqrt(len(orders)) + 2
            )
    cash_sample = {
        row.order_id
        for row in estimates.sample_orders(
            star.sliced(payment_method="Cash").lines()
        ).collect()
    }
    assert cash_sample == sampled.keys() & set(
        lines.order_id[lines.payment_method == "Cash"]
    )


def test_menu_peers_are_exact_nearest_neighbours(star, lines):
    profiles = compute_line_shares(lines, "category")
    peers = stores.find_menu_peers(star).collect()
    assert len(peers) == 5 * len(profiles)
    for store, rank, peer, distance in peers:
        distances = np.sqrt(
            ((profiles.drop(store) - profiles.loc[store]) ** 2).sum(axis=1)
        )
        assert (
            distances[peer]
            == pytest.approx(distance, abs=1e-7)
            == sorted(distances)[rank - 1]
        )


def test_traffic_clusters_are_compact_and_assign_stores_to_nearest_centroid(
    star, lines
):
    profiles = compute_line_shares(lines, "order_hour")
    clustering = stores.traffic_types(star)
    assignments = clustering.stores.toPandas().set_index("store_id").loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(assignments.cluster_id) == list(distances.argmin(axis=1))
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1), abs=1e-7)
    assert (assignments.distance**2).sum() <= 0.35 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert clustering.profiles.count() == 4 * 24


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([8, 8, 8], 1), ([8, 8, 20], 2), ([8] * 40 + [9, 10, 11], 4)],
)
def test_traffic_cluster_count_is_limited_by_distinct_profiles(spark, hours, clusters):
    sales = [
        make_fact_line(store_id=str(store), order_hour=hour)
        for store, hour in enumerate(hours)
    ]
    assignments = stores.traffic_types(
        make_star(spark, sales), min_lines=1
    ).stores.collect()
    assert {(row.cluster_id, row.distance) for row in assignments} == {
        (cluster, 0.0) for cluster in range(clusters)
    }


def test_demand_index_reproduces_monthly_totals(star, lines):
    order_counts = (
        lines.groupby(["store_id", "month"]).order_id.nunique().unstack(fill_value=0)
    )
    index = demand_index(star).toPandas().set_index("sales_month").demand_index
    weights = (order_counts > 0) * index
    fitted = weights.mul(order_counts.sum(axis=1) / weights.sum(axis=1), axis=0)
    assert index.mean() == pytest.approx(1)
    assert fitted.sum().to_dict() == pytest.approx(
        order_counts.sum().to_dict(), rel=1e-9
    )


def test_demand_index_controls_for_store_openings_and_scales_disconnected_months_separately(
    spark,
):
    order_counts = {
        ("old", 1): 1,
        ("old", 2): 2,
        ("new", 2): 20,
        ("new", 3): 30,
        ("apart", 7): 3,
        ("apart", 8): 1,
    }
    sales = [
        make_fact_line(order, date(2024, month, 1), store_id=store)
        for (store, month), count in order_counts.items()
        for order in range(count)
    ]
    index = demand_index(make_star(spark, sales)).orderBy("sales_month").collect()
    assert [row.demand_index for row in index] == pytest.approx([0.5, 1, 1.5, 1.5, 0.5])


def test_discount_regression_recovers_exact_coefficients(spark):
    sales = [
        make_fact_line(
            1, day, discount=tenths / 10, quantity=1 + 2 * tenths + 3 * is_weekend
        )
        for is_weekend, day in enumerate(["2024-01-05", "2024-01-06"])
        for tenths in range(3)
    ]
    underdetermined_sales = [
        make_fact_line(product_id="PRD_0001", quantity=quantity) for quantity in (1, 2)
    ]
    effects_df = estimate_discount_effects(
        make_star(spark, sales + underdetermined_sales), min_lines=2
    )
    assert_same_rows(
        effects_df, [("Latte", 6, 1.0, 20.0, 3.0), ("Bagel", 2, None, None, None)]
    )


def test_large_baskets_yield_all_product_pairs(spark):
    products = [
        (f"PRD_{number}", f"{number:03d}", "Any", "Any") for number in range(300)
    ]
    sales = [
        make_fact_line(order, product_id=product_id)
        for order in (1, 2)
        for product_id, *_ in products
    ]
    pairs_df = baskets.find_product_pairs(make_star(spark, sales, products=products))
    assert collect_sorted_rows(pairs_df.groupBy("baskets", "lift").count()) == [
        (2, 1.0, math.comb(300, 2))
    ]


def test_add_on_suggestions_beat_best_seller_baseline_without_leakage(star, lines):
    model = baskets.suggest_add_ons(star)
    suggested = model.rows.toPandas().groupby("product").suggestion.agg(set)
    order_dates = lines.groupby("order_id").order_date.min()
    holdout_ids = order_dates.index[
        order_dates > lines.order_date.max() - timedelta(90)
    ]
    holdout = (
        lines[lines.order_id.isin(holdout_ids)]
        .dropna()
        .groupby("order_id")["product"]
        .agg(set)
    )
    hits = [
        bool(suggested[name] & names)
        for names in holdout
        if len(names) > 1
        for name in names
        if name in suggested
    ]

    assert all(len(add_ons - {name}) == 3 for name, add_ons in suggested.items())
    assert model.scores["hit_rate"] == pytest.approx(np.mean(hits))
    assert model.scores["hit_rate"] >= 1.3 * model.scores["baseline_hit_rate"]
    masked_product_id = when(
        col("order_id").isin(holdout_ids.tolist()), "PRD_0001"
    ).otherwise(col("product_id"))
    assert_same_rows(
        baskets.suggest_add_ons(
            star.with_attributes(product_id=masked_product_id)
        ).rows,
        model.rows,
    )


def test_demand_forecast_beats_last_week_baseline_without_leakage(star, lines):
    model = forecasts.forecast_daily_category_demand(star)
    rows = model.rows.collect()
    units = lines.groupby(["category", lines.order_date.dt.date]).quantity.sum()
    holdout_start = lines.order_date.max().date() - timedelta(27)
    assert len(rows) == 28 * lines.category.nunique()
    for category, day, actual, baseline, _ in rows:
        baseline_date = holdout_start + timedelta((day - holdout_start).days % 7 - 7)
        assert (actual, baseline) == (
            units.get((category, day), 0),
            units.get((category, baseline_date), 0),
        )
    assert model.scores["forecast_rmse"] < model.scores["baseline_rmse"]
    masked_model = forecasts.forecast_daily_category_demand(
        override_values_from_date(star, holdout_start, quantity=99)
    )
    assert_same_rows(
        masked_model.rows.drop("actual_units"), model.rows.drop("actual_units")
    )


def test_revenue_forecast_beats_last_month_baseline_without_leakage(star, lines):
    model = forecasts.forecast_monthly_store_revenue(star)
    revenue = lines.groupby(["month", "store_id"]).revenue.sum()
    last_train_month, *holdout_months = sorted(lines.month.unique())[-4:]
    revenue_columns = [
        col(f"{kind}_revenue").cast("double") for kind in ("actual", "baseline")
    ]
    assert_same_rows(
        model.rows.select("store_id", "sales_month", *revenue_columns),
        [
            (store, month, float(revenue.get((month, store), 0)), baseline)
            for store, baseline in revenue[last_train_month].items()
            for month in holdout_months
        ],
    )
    assert model.scores["forecast_mae"] < model.scores["baseline_mae"]
    masked_model = forecasts.forecast_monthly_store_revenue(
        override_values_from_date(
            star, date.fromisoformat(f"{holdout_months[0]}-01"), revenue=99
        )
    )
    assert_same_rows(
        masked_model.rows.drop("actual_revenue"), model.rows.drop("actual_revenue")
    )


def test_classifier_identifies_returning_customers_without_label_leakage(star):
    model = predict_returning(star)
    orders = model.rows.toPandas()
    positive_count = orders.is_returning.sum()
    negative_count = (~orders.is_returning).sum()
    roc_auc = (
        orders.probability.rank()[orders.is_returning].mean() - (positive_count + 1) / 2
    ) / negative_count

    assert roc_auc >= 0.72 and model.scores["roc_area"] == pytest.approx(
        roc_auc, abs=1e-3
    )
    assert orders.probability.mean() == pytest.approx(
        orders.is_returning.mean(), abs=0.05
    )
    assert set(model.importance) == set(FEATURES)
    masked_label = when(
        col("order_id").isin(orders.order_id.tolist()), "New"
    ).otherwise(col("customer_type"))
    masked_model = predict_returning(
        replace(star, fact=star.fact.withColumn("customer_type", masked_label))
    )
    assert_same_rows(
        masked_model.rows.drop("is_returning"), model.rows.drop("is_returning")
    )


@pytest.mark.parametrize("tables", ["no sales", "one line", "awkward"])
def test_models_return_finite_values_on_degenerate_data(spark, tmp_path, tables):
    if tables == "awkward":
        folder = write_edge_case_data(tmp_path)
    else:
        sales = [make_fact_line()] if tables == "one line" else []
        folder = write_data_folder(
            tmp_path,
            fact_sales=sales,
            dim_product=[("PRD_0003", "Latte", "Coffee", "Large")],
        )
    models = {
        name: query
        for name, query in get_named_queries().items()
        if query.__module__ == queries.__name__
    }
    non_sql_models = {
        name: query
        for name, query in models.items()
        if name not in get_sql_definitions()
    }
    for name, rows in map_concurrently(
        spark, lambda query: query(spark, folder).collect(), non_sql_models
    ).items():
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        ), name
        assert not rows or tables != "no sales", name
