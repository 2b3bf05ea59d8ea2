"""Test the generic operators against brute-force results on multi-partition data."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tillstar.errors import IntegrityError
from tillstar.operators.components import connected_components
from tillstar.operators.joins import (
    join_null_safe,
    join_many_to_one,
    full_outer_join_all,
)
from tillstar.operators.neighbours import nearest_neighbours
from tillstar.operators.percentiles import exact_percentiles
from tillstar.operators.ranking import (
    sort_by_measure,
    top_with_ties,
    with_row_number,
    with_rank,
    with_shares,
)


@pytest.fixture(autouse=True)
def keep_partitions_apart(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def scores():
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * 8 + ["cold", None]), member, rng.randint(-5, 20))
        for member in range(300)
    ]


def make_scores_df(spark, scores):
    return make_df(spark, scores, "team string, member int, score int").repartition(5)


def test_row_numbers_are_consecutive_across_partitions(spark, scores):
    team_counts, expected = Counter(), []
    for team, member, score in sorted(scores, key=lambda row: (-row[2], row[1])):
        team_counts[team] += 1
        expected.append((team, member, score, team_counts[team]))
    assert_same_rows(
        with_row_number(
            make_scores_df(spark, scores), [desc("score"), "member"], by=["team"]
        ),
        expected,
    )


def test_ties_share_a_rank(spark, scores):
    expected = [
        (
            team,
            member,
            score,
            1
            + sum(
                other_team == team and other > score for other_team, _, other in scores
            ),
        )
        for team, member, score in scores
    ]
    df = make_scores_df(spark, scores)
    assert_same_rows(with_rank(df, "score", "rank", by=["team"]), expected)
    assert_same_rows(
        top_with_ties(df, "score", 2, by=["team"]),
        [row for row in expected if row[3] <= 2],
    )


def test_sort_by_measure_breaks_ties_by_member_with_nulls_last(spark):
    df = make_df(
        spark,
        [(None, 5), ("b", 5), ("a", 5), ("z", 9), ("c", 1)],
        "member string, score int",
    )
    assert [
        row.member for row in sort_by_measure(df, "score", ["member"], top=4).collect()
    ] == ["z", "a", "b", None]


def test_shares_are_zero_when_total_is_zero(spark):
    df = make_df(
        spark, [("a", 1), ("a", 3), (None, 2), (None, -2)], "team string, score int"
    )
    shares_df = with_shares(df, {"share": "score"}, by=["team"])
    assert_same_rows(
        shares_df, [("a", 1, 0.25), ("a", 3, 0.75), (None, 2, 0.0), (None, -2, 0.0)]
    )


def test_many_to_one_join_keeps_all_rows_and_does_not_match_null_keys(spark):
    df = make_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = make_df(
        spark, [("a", 1), (None, 2), (None, 3)], "key string, value int"
    )
    assert_same_rows(
        join_many_to_one(df, lookup_df, ["key"]),
        [("a", 1), ("a", 1), ("b", None), (None, None)],
    )


def test_many_to_one_join_rejects_duplicate_lookup_key_even_if_unused(spark):
    lookup_df = make_df(
        spark, [("a", 1), ("twice", 2), ("twice", 2)], "key string, value int"
    )
    with pytest.raises(IntegrityError, match="twice"):
        join_many_to_one(make_df(spark, [("a",)], "key string"), lookup_df, ["key"])


def test_null_safe_joins_match_null_keys(spark):
    left_df = make_df(spark, [(None, 1), ("a", 2)], "key string, left int")
    right_df = make_df(spark, [(None, 3), ("b", 4)], "key string, right int")
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"]), [(None, 1, 3), ("a", 2, None)]
    )
    assert_same_rows(
        full_outer_join_all([left_df, right_df], ["key"]),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_exact_percentiles_are_independent_of_band_width(spark, band_width):
    rng = random.Random(2)
    percents = [1, 25, 50, 99, 100]
    groups = {
        "one": [4],
        "tied": [3] * 9 + [8],
        "wide": sorted(rng.randint(-40, 90) for _ in range(200)),
    }
    df = make_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    assert_same_rows(
        exact_percentiles(
            df.groupBy("name", "value").count(), ["name"], "value", percents, band_width
        ),
        [
            (name, *[values[math.ceil(len(values) * p / 100) - 1] for p in percents])
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("last_edges", [20, 1000])
def test_connected_components_handles_long_chains_and_hubs(spark, last_edges):
    chain = random.Random(3).sample(range(120), 120)
    hub = range(200, 260)
    edges = [*pairwise(chain), *[(200, spoke) for spoke in hub], (300, 301), (301, 300)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a bigint, b bigint"), last_edges
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(hub),
        {300, 301},
    ]


@pytest.mark.parametrize("cell_size", [16, 1024])
def test_nearest_neighbours_are_exact_with_clusters_duplicates_and_outliers(
    spark, cell_size
):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [
            rng.random((150, 3)),
            rng.normal(0.5, 0.001, (50, 3)),
            [[0.2] * 3] * 100,
            [[50, 0, 0]],
        ]
    )
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)

    points_df = make_df(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )
    neighbours = collect_sorted_rows(
        nearest_neighbours(points_df, dimensions=3, k=3, cell_size=cell_size)
    )
    assert (
        len({(point, neighbour) for point, _, neighbour, _ in neighbours})
        == len(neighbours)
        == 3 * len(points)
    )
    for point, rank, neighbour, distance in neighbours:
        assert distance == pytest.approx(distances[point, neighbour])
        assert distance == pytest.approx(np.sort(distances[point])[rank - 1])
