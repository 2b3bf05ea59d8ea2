"""Tests for column functions, using edge cases and Python reference results. Invalid values are synthetic test data."""

import math
import re
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bit_or, col, struct

from tests.support import evaluate_column_function, make_df, collect_sorted_rows
from tillstar.functions import calendar, dates, times
from tillstar.functions.bit_sets import block_and_bit, count_members, explode_members
from tillstar.functions.money import cents_to_amount, round_to_cents, sum_money
from tillstar.functions.numbers import to_number, whole_number
from tillstar.functions.ratios import ratio, safe_divide
from tillstar.functions.text import format_key, trim_text

# Each Hypothesis example runs a Spark job, so use few examples with many values each.
large_example_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def assert_maps(spark, function, expected: dict, invalid=(), data_type="string"):
    cases = expected | dict.fromkeys([*invalid, None])
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def iso_date(parser):
    return lambda value: dates.format_date(parser(value))


def clock(parser):
    return lambda value: times.format_time(parser(value))


def test_serial_dates_use_1899_12_30_epoch(spark):
    expected = {
        45292.75: "2024-01-01",
        45351.0: "2024-02-29",
        60.0: "1900-02-28",
        -0.5: "1899-12-29",
        -693593.0: "0001-01-01",
        2958465.9: "9999-12-31",
    }
    invalid = [-693593.5, 2958466.0, 1e30, math.inf, math.nan]
    assert_maps(spark, iso_date(dates.date_from_serial), expected, invalid, "double")


def test_date_from_text_prefers_month_first(spark):
    numeric_dates = [
        "2024-3-5",
        "2024-03-05T17:45:00.123",
        "2024-03-05 7:45:00",
        "2024/3/05",
        "20240305",
        "03/05/2024",
    ]
    month_name_dates = ["Mar 5, 2024", "MARCH 05, 2024", "5 mar 2024", "05-Mar-2024"]
    expected = dict.fromkeys([*numeric_dates, *month_name_dates], "2024-03-05") | {
        "13/02/2024": "2024-02-13"
    }
    out_of_range = [
        "2024-02-30",
        "2023-02-29",
        "31/04/2024",
        "13/13/2024",
        "0000-01-01",
        "2024-03-05 24:00:00",
    ]
    unsupported = [
        "45292",
        "2024",
        "2024-03",
        "soon",
        "",
        "5 March 2024",
        "Marc 5, 2024",
        "5 Mar-2024",
        "2024-03-05\n",
    ]
    assert_maps(
        spark, iso_date(dates.date_from_text), expected, [*out_of_range, *unsupported]
    )


@large_example_settings
@given(st.lists(st.dates(date(1000, 1, 1)), min_size=30, max_size=30))
def test_dates_round_trip_through_supported_formats(spark, days):
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y%m%d",
        "%m/%d/%Y",
        "%b %d, %Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%d-%b-%Y",
    ]
    expected = {
        day.strftime(date_format): day.isoformat()
        for day in days
        for date_format in date_formats
    }
    assert_maps(spark, iso_date(dates.date_from_text), expected)


def test_time_from_timestamp_truncates_fractional_seconds(spark):
    expected = {
        datetime(2024, 3, 5, 17, 45, 10, 900_000): "17:45:10",
        datetime(1899, 12, 30, 0, 0, 1): "00:00:01",
    }
    assert_maps(
        spark, clock(times.time_from_timestamp), expected, data_type="timestamp_ntz"
    )


def test_durations_round_half_to_even_and_wrap(spark):
    expected = {
        91800.0: "01:30:00",
        -3600.0: "23:00:00",
        0.5: "00:00:00",
        1.5: "00:00:02",
        -86400.0: "00:00:00",
    }
    assert_maps(spark, clock(times.time_from_duration), expected, data_type="double")


def test_time_from_fraction_accepts_zero_to_one_inclusive(spark):
    expected = {0.5: "12:00:00", 0.75: "18:00:00"} | dict.fromkeys(
        [0.0, 0.999999, 1.0], "00:00:00"
    )
    assert_maps(
        spark,
        clock(times.time_from_fraction),
        expected,
        [-0.1, 1.01, math.inf, math.nan],
        "double",
    )


def test_time_from_text_parses_supported_formats(spark):
    expected = {
        "7:05": "07:05:00",
        "07:05:09.999999": "07:05:09",
        "2:05 PM": "14:05:00",
        "12:00 am": "00:00:00",
        "12:30:15 Pm": "12:30:15",
        "2024-03-05": "00:00:00",
        "2024-3-5T9:08:07.5": "09:08:07",
    }
    invalid = [
        "24:00",
        "7:60",
        "7:5",
        "13:00 PM",
        "0:30 AM",
        "2:05PM",
        "7:05:09.1234567",
        "2024-02-30 7:05:09",
        "",
    ]
    assert_maps(spark, clock(times.time_from_text), expected, invalid)


def test_time_parsing_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = "2021-03-14 2:30:00"
    assert_maps(spark, clock(times.time_from_text), {dst_gap_timestamp: "02:30:00"})


def test_to_number_accepts_only_decimal_or_scientific_notation(spark):
    expected = {
        "7.": 7.0,
        ".5": 0.5,
        "+3": 3.0,
        "-1e2": -100.0,
        "4.50000E+00": 4.5,
        "1e308": 1e308,
    }
    accepted_by_cast = [
        "3d",
        "1f",
        "NaN",
        "inf",
        "-Infinity",
        "0x1p3",
        "1e400",
        "\x011",
    ]
    assert_maps(
        spark,
        to_number,
        expected,
        [*accepted_by_cast, "$6", "2,450", "1_0", ".", "-", "", "1٣1"],
    )


@large_example_settings
@given(
    st.lists(st.text("019.eE+-xXpdf,/: \x00", max_size=6), min_size=150, max_size=150)
)
def test_to_number_matches_reference_parser(spark, texts):
    def parse_number(text: str) -> float | None:
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        return float(text) if is_number and math.isfinite(float(text)) else None

    assert_maps(spark, to_number, {text: parse_number(text) for text in texts})


def test_whole_number_enforces_inclusive_bounds(spark):
    invalid = [2.5, -1.0, 24.0, math.inf, math.nan]
    assert_maps(
        spark,
        lambda value: whole_number(value, 0, 23),
        {0.0: 0, 23.0: 23},
        invalid,
        "double",
    )
    assert_maps(spark, whole_number, {-(2.0**63): -(2**63)}, [2.0**63], "double")


def test_money_rounds_floating_point_cents_half_to_even(spark):
    rounded = {
        0.125: "0.12",
        0.375: "0.38",
        1.015: "1.01",
        0.575: "0.57",
        -3.456: "-3.46",
        1e15: "1000000000000000",
    }
    expected = {number: Decimal(amount) for number, amount in rounded.items()}
    invalid = [1e16, 1e308, math.inf, math.nan]
    assert_maps(
        spark,
        lambda number: cents_to_amount(round_to_cents(number)),
        expected,
        invalid,
        "double",
    )


def test_sum_money_is_exact_when_cents_exceed_bigint_range(spark):
    amounts = [Decimal("9999999999999999.99")] * 20 + [
        Decimal("-0.01"),
        Decimal("-12345678901.23"),
    ]
    amounts_df = make_df(
        spark, [(amount,) for amount in amounts], "amount decimal(18,2)"
    )
    assert amounts_df.agg(sum_money("amount")).first()[0] == sum(amounts)
    assert amounts_df.limit(0).agg(sum_money("amount")).first()[0] is None


def test_trim_text_matches_python_strip(spark):
    whitespace = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    ]
    non_whitespace = [
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\x00",
        "\x1b",
        "~",
        "à",
        "\N{CROISSANT}",
    ]
    texts = [
        text
        for char in whitespace + non_whitespace
        for text in (char, f"{char}a  b", f"a{char}", f" {char}a{char} ")
    ]
    assert_maps(spark, trim_text, {text: text.strip() or None for text in [*texts, ""]})


def test_format_key_zero_pads_without_truncating(spark):
    expected = {7: "STR_007", 999: "STR_999", 1000: "STR_1000"}
    assert_maps(
        spark,
        lambda number: format_key("STR_", number, 3),
        expected,
        data_type="bigint",
    )


def test_calendar_parts_match_python(spark):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(400)] + [
        date(1899, 12, 30)
    ]

    def build_calendar_struct(day):
        month = calendar.month_label(calendar.month_index(day))
        return struct(
            *calendar.calendar_parts(day).values(), calendar.is_weekend(day), month
        )

    assert evaluate_column_function(spark, build_calendar_struct, days, "date") == [
        (
            day.year,
            (day.month + 2) // 3,
            f"{day:%b}",
            day.day,
            f"{day:%A}",
            day.weekday() >= 5,
            f"{day:%Y-%m}",
        )
        for day in days
    ]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            calendar.TIME_BANDS,
            ["night", "morning", "morning", "afternoon", "evening", "night"],
        ),
        (
            {"lunch": (11, 12), "day": (5, 20)},
            ["night", "day", "lunch", "lunch", "day", "night"],
        ),
    ],
)
def test_time_band_returns_first_matching_band(spark, bands, expected):
    assert (
        evaluate_column_function(
            spark,
            lambda hour: calendar.time_band(hour, bands),
            [4, 5, 11, 12, 15, 21],
            "int",
        )
        == expected
    )


def test_division_falls_back_only_for_zero_or_null_denominator(spark):
    pairs_df = make_df(
        spark,
        [(1, 1, 4), (2, 1, 0), (3, 1, None), (4, None, 4)],
        "place int, a int, b int",
    )
    quotients_df = pairs_df.select(
        "place", ratio("a", "b"), safe_divide("a", "b"), safe_divide("a", "b", 1)
    )
    assert collect_sorted_rows(quotients_df) == [
        (1, 0.25, 0.25, 0.25),
        (2, None, 0, 1),
        (3, None, 0, 1),
        (4, None, None, None),
    ]


def test_bit_sets_round_trip_distinct_ids(spark):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    block, bit = block_and_bit(col("id"))
    ids_df = make_df(spark, [(member,) for member in ids * 2], "id bigint")
    bit_sets_df = ids_df.groupBy(block.alias("block")).agg(bit_or(bit).alias("bits"))
    assert bit_sets_df.agg(count_members("bits")).first()[0] == len(ids)
    assert sorted(
        row.id for row in explode_members(bit_sets_df, "block", "bits", "id").collect()
    ) == sorted(ids)
