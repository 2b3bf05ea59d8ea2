"""Test star schema construction and integrity checks."""

from datetime import date
from itertools import product

import pytest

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
    make_star,
)
from tillstar import schema
from tillstar.errors import IntegrityError
from tillstar.model.build import build_fact, build_star
from tillstar.model.dimensions import (
    PRODUCT,
    STORE,
    attach_surrogate_keys,
    find_unmatched_members,
)
from tillstar.model.integrity import check_integrity
from tillstar.quality.validation import clean_sales

SATURDAY = (date(2024, 1, 6), 2024, 1, "Jan", 6, "Saturday")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        make_raw_row(2),
        make_raw_row(3),
        make_raw_row(
            4,
            store="Station",
            city="Northam",
            product_size="Small",
            order_date="2024-02-29",
        ),
        make_raw_row(5, store="Station", city="Eastby"),
    ]
    return clean_sales(feed(spark, rows))


def test_surrogate_keys_follow_code_point_order_regardless_of_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        "Tea",
        "tea",
        "Éclair",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{CROISSANT}",
    ]
    members = list(product(names, ["Cold", "Hot"], ["Large", "Medium", "Small"]))
    df = make_df(
        spark, members[::-1] * 3, "product string, category string, product_size string"
    ).repartition(7)
    expected = [
        (f"PRD_{number:04d}", *member) for number, member in enumerate(members, 1)
    ]
    assert collect_sorted_rows(PRODUCT.build(df)) == expected


def test_joining_star_reproduces_source_lines(spark, lines):
    star = build_star(lines, make_df(spark, CITY_REGIONS[:2], schema.CITY_REGIONS))
    assert tuple(star.fact.columns) == schema.FACT_COLUMNS
    assert collect_sorted_rows(star.stores) == [
        ("STR_001", "Harbour", "Midham"),
        ("STR_002", "Station", "Eastby"),
        ("STR_003", "Station", "Northam"),
    ]
    assert collect_sorted_rows(star.dates) == [
        (*SATURDAY, True),
        (date(2024, 2, 29), 2024, 1, "Feb", 29, "Thursday", False),
    ]
    assert collect_sorted_rows(star.locations) == [
        ("Eastby", None, None, "unmapped", 1),
        ("Midham", "Plain", "Central", "mapped", 1),
        ("Northam", None, None, "unmapped", 1),
    ]
    assert collect_sorted_rows(
        star.lines(*schema.CELL_COLUMNS), *schema.CELL_COLUMNS
    ) == collect_sorted_rows(lines, *schema.CELL_COLUMNS)


@pytest.mark.parametrize(
    ("stores", "line_count", "complaint"),
    [
        (STORES[:3], 4, "1 fact rows have no store_id"),
        (
            [*STORES, ("STR_009", "Harbour", "Midham")],
            4,
            "repeated: DimStore .*Harbour",
        ),
        (
            [*STORES, ("STR_001", "Other", "Midham")],
            4,
            "repeated: DimStore id .*STR_001",
        ),
        (STORES, 5, "5 lines became 4"),
    ],
)
def test_build_fact_rejects_invalid_keys_and_row_count_mismatch(
    spark, lines, stores, line_count, complaint
):
    star = make_star(spark, [], stores)
    with pytest.raises(IntegrityError, match=complaint):
        build_fact(lines, star.stores, star.products, line_count)


def test_unmatched_dimension_members_are_listed_once(spark, lines):
    star = make_star(spark, [], STORES[2:], PRODUCTS[:3])
    unmatched_df = find_unmatched_members(
        attach_surrogate_keys(lines, star.stores, star.products)
    )
    assert_same_rows(
        unmatched_df.select("dimension", "store", "product", "lines"),
        [("store", "Harbour", None, 2), ("product", None, "Latte", 1)],
    )


def test_dimension_merge_continues_from_max_id_and_is_idempotent(spark, lines):
    existing = [("STR_999", "Station", "Eastby"), ("STR_5000x", "Kiosk", "Eastby")]
    merged_df = STORE.merge(make_df(spark, existing, schema.DIM_STORE), lines)
    added = [
        ("STR_1000", "Harbour", "Midham", True),
        ("STR_1001", "Station", "Northam", True),
    ]
    assert_same_rows(merged_df, [*[(*row, False) for row in existing], *added])
    assert STORE.merge(merged_df.drop("is_new"), lines).filter("is_new").isEmpty()


@pytest.mark.parametrize(
    ("dates", "unmapped", "repeated"),
    [([SATURDAY], 0, 0), ([], 1, 0), ([SATURDAY, SATURDAY], 0, 1)],
)
def test_integrity_check_fails_on_unmapped_or_duplicate_keys_but_allows_unused_keys(
    spark, dates, unmapped, repeated
):
    report = check_integrity(make_star(spark, [make_fact_line()], dates=dates))
    assert (report.unmapped, report.repeated, report.unused) == (unmapped, repeated, 6)
    assert report.passed == (not unmapped and not repeated)


def test_create_views_exposes_tables_to_sql(spark):
    make_star(spark, [make_fact_line()]).create_views()
    assert collect_sorted_rows(
        spark.sql("SELECT store FROM FactSales JOIN DimStore USING (store_id)")
    ) == [("Harbour",)]
