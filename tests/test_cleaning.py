"""Tests for validating and cleaning raw tables. Invalid rows are synthetic test data."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit

from tests.support import (
    assert_same_rows,
    cell,
    feed,
    make_raw_row,
    collect_sorted_rows,
)
from tillstar.errors import ValidationError
from tillstar.quality.cleaning import RULES, validate_rows
from tillstar.quality.free_form import recover_dates_and_times
from tillstar.quality.validation import (
    clean_feed,
    clean_sales,
    validate_files,
    list_violations,
    quarantine_feed,
)
from tillstar.schema import CELL_COLUMNS, SHEET_HEADINGS


@pytest.fixture
def sheet(spark):
    """Return one valid row with worksheet headers as column names and no source metadata."""
    return feed(spark, [make_raw_row()]).select(*CELL_COLUMNS).toDF(*SHEET_HEADINGS)


def test_trims_headers_and_preserves_extra_columns(sheet):
    padded_df = sheet.withColumnRenamed("Store", " Store\t").withColumn(
        "Till no.", lit(7)
    )
    (row,) = clean_sales(padded_df).collect()
    assert (row.store, row["Till no."], row.source_row) == ("Harbour", 7, 2)


def test_renames_extra_column_on_case_insensitive_collision(sheet):
    (row,) = clean_sales(sheet.select("*", lit("a note").alias("STORE"))).collect()
    assert (row.store, row.STORE_) == ("Harbour", "a note")


def test_reports_duplicate_columns_before_missing_columns(sheet):
    with pytest.raises(ValidationError, match="more than once: Store$"):
        clean_sales(sheet.withColumnRenamed("City", "Store "))


def test_reports_all_missing_columns_in_sheet_order(sheet):
    with pytest.raises(ValidationError, match="missing: Hour, Cost$"):
        clean_sales(sheet.drop("Hour").withColumnRenamed("Cost", "cost"))


def test_rejects_empty_table(sheet):
    with pytest.raises(ValidationError, match="no rows"):
        clean_sales(sheet.limit(0))


@pytest.mark.parametrize(
    ("order_date", "order_time"),
    [
        (date(2024, 1, 1), timedelta(hours=42, milliseconds=500)),
        (datetime(2024, 1, 1, 23, 59), datetime(1999, 9, 9, 18, 0, 0, 900_000)),
        (45292, 0.75),
        (" 1/1/2024", "6:00 pm "),
    ],
)
def test_selects_parser_by_column_type(sheet, order_date, order_time):
    def to_literal(value):
        return (
            lit(str(value)).cast("timestamp")
            if isinstance(value, datetime)
            else lit(value)
        )

    cleaned_df = clean_sales(
        sheet.withColumns(
            {"OrderDate": to_literal(order_date), "OrderTime": to_literal(order_time)}
        )
    )
    assert collect_sorted_rows(
        cleaned_df, "order_date", "order_time", "order_hour"
    ) == [(date(2024, 1, 1), "18:00:00", 18)]


def test_numeric_columns_need_no_parsing(sheet):
    exact_amount = Decimal("1234567890123456.78")
    cleaned_df = clean_sales(
        sheet.withColumns(
            {"Quantity": lit(3.0), "Revenue": lit(exact_amount), "Cost": lit(1.015)}
        )
    )
    assert collect_sorted_rows(cleaned_df, "quantity", "revenue", "cost") == [
        (3, exact_amount, Decimal("1.01"))
    ]


def test_quarantines_booleans_and_invalid_numbers(sheet):
    invalid_values = {
        "OrderDate": True,
        "OrderTime": False,
        "Quantity": 2.5,
        "OrderID": math.nan,
        "Cost": math.inf,
    }
    result = clean_feed(
        sheet.withColumns(
            {header: lit(value) for header, value in invalid_values.items()}
        )
    )
    assert result.quarantine.first().broken_rules == [
        SHEET_HEADINGS[header] for header in invalid_values
    ]


def test_parsing_numeric_text_as_serials_is_opt_in(sheet):
    text_df = sheet.withColumn(
        "OrderDate", explode(lit(["45292", "20240101"]))
    ).withColumn("OrderTime", lit(".75"))
    assert clean_feed(text_df).invalid_rows == 2
    cleaned_df = clean_sales(text_df, numeric_text=True)
    assert (
        collect_sorted_rows(cleaned_df, "order_date", "order_time")
        == [(date(2024, 1, 1), "18:00:00")] * 2
    )


def test_reports_first_failed_rule_with_five_sample_rows(spark):
    raw_df = feed(
        spark,
        [
            make_raw_row(2, store=" "),
            *[
                make_raw_row(row_number, order_time="late")
                for row_number in range(14, 7, -1)
            ],
        ],
    )
    with pytest.raises(
        ValidationError,
        match="order_time at a.xlsx:8, a.xlsx:9, a.xlsx:10, a.xlsx:11, a.xlsx:12$",
    ):
        clean_sales(raw_df)
    assert collect_sorted_rows(validate_files(validate_rows(raw_df))) == [
        ("a.xlsx", 8, False, "order_time", 7, "8, 9, 10, 11, 12")
    ]


def test_order_hour_is_always_derived_from_order_time(spark):
    raw_hours = ["8", "8.0", "9", "x", None]
    result = clean_feed(
        feed(
            spark,
            [
                make_raw_row(row_number, order_hour=hour)
                for row_number, hour in enumerate(raw_hours, 2)
            ],
        )
    )
    assert result.counts == {"rows_read": 5, "rows_quarantined": 0, "repaired_hours": 3}
    assert collect_sorted_rows(result.lines, "order_hour") == [(8,)] * 5


def test_cleaning_is_idempotent(spark, data_dir):
    result = clean_feed(spark.read.parquet(f"{data_dir}/sheet_rows.parquet"))
    assert result.lines.count() + result.quarantine.count() == result.rows_read
    assert_same_rows(clean_sales(result.lines), result.lines)


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, output):
    raw_df = feed(
        spark,
        [
            make_raw_row(2),
            make_raw_row(3, **dict.fromkeys(RULES)),
            make_raw_row(4, cost=" $6 ", city="\t"),
        ],
    )
    quarantine_feed(raw_df, output)
    quarantine_df = quarantine_feed(raw_df, output)
    assert_same_rows(
        quarantine_df.select(*CELL_COLUMNS),
        raw_df.filter("source_row > 2").select(*CELL_COLUMNS),
    )
    assert_same_rows(
        list_violations(quarantine_df).drop("source_file"),
        [
            *[(3, rule, None, rule == "order_date", 16) for rule in RULES],
            (4, "cost", " $6 ", True, 2),
            (4, "city", "\t", False, 2),
        ],
    )


def test_infers_unlisted_date_formats(spark):
    inferred = [
        "Tuesday, the 5th of March 2024",
        "5 March 2024 at 3:15 p.m.",
        "mar. 5 '24",
        "05MAR2024",
        "2024 Mar 5",
        "2024.03.05",
        "3-5-24",
        "2024-03-05T23:30:00+02:00",
        "20240305T233000Z",
        "Tue Mar  5 09:00:00 EST 2024",
    ]
    unparseable = [
        "March 2024",
        "30 February 2024",
        "45292",
        "5 Smarch 2024",
        "1.2.3.4",
        "soon",
    ]
    texts = [*inferred, *unparseable, "2024-03-05"]
    parsed_df = recover_dates_and_times(
        feed(
            spark,
            [
                make_raw_row(row_number, order_date=text)
                for row_number, text in enumerate(texts)
            ],
        )
    )
    assert {
        texts[row.source_row]: (row.order_date, row.date_layout)
        for row in parsed_df.collect()
    } == {
        **dict.fromkeys(inferred, (date(2024, 3, 5), "inferred")),
        **dict.fromkeys(unparseable, (None, "unreadable")),
        "2024-03-05": (date(2024, 3, 5), "listed"),
    }


def test_infers_unlisted_time_formats(spark):
    expected = {
        "3pm": "15:00:00",
        "12.30 a.m.": "00:30:00",
        "noon": "12:00:00",
        "14h05": "14:05:00",
        "0730 hrs": "07:30:00",
        "7 o'clock": "07:00:00",
        "03/05/2024 9:08:07,5 UTC": "09:08:07",
        "3:15 in the afternoon": "15:15:00",
        "3:15p": "15:15:00",
        "PM 3:15": "15:15:00",
        "7 o'clock in the evening": "19:00:00",
        "9 this morning": "09:00:00",
        "11:05 at night": "23:05:00",
        "2 at night": "02:00:00",
        "half past 3 pm": "15:30:00",
        "quarter to 3pm": "14:45:00",
        "10 minutes to midnight": "23:50:00",
        "20 past 8": "08:20:00",
        "UTC+02:00 14:05": "14:05:00",
        "Tue 5th of March 2024 at 2.05 pm": "14:05:00",
    }
    invalid_times = [
        "25:00",
        "24:00:00",
        "13 pm",
        "7:61",
        "-1:30",
        "30.2.2024 14:05",
        "half past 3:10",
    ]
    expected |= dict.fromkeys(
        [
            *invalid_times,
            "lunch",
            "0.5",
            "9 to 10 am",
            "3pm or 4pm",
            "not before 14:05 tomorrow",
        ]
    )
    texts = list(expected)
    parsed_df = recover_dates_and_times(
        feed(
            spark,
            [
                make_raw_row(row_number, order_time=text)
                for row_number, text in enumerate(texts)
            ],
        )
    )
    assert {
        texts[row.source_row]: row.order_time for row in parsed_df.collect()
    } == expected


def test_format_inference_is_opt_in(spark):
    free_form_row = make_raw_row(2, order_date="5.13.24", order_time="3pm")
    raw_df = feed(
        spark, [free_form_row, make_raw_row(3, order_date=cell("bool", "1.1.24"))]
    )
    assert clean_feed(raw_df).invalid_rows == 2
    cleaned_df = clean_feed(raw_df, free_form=True).lines
    assert collect_sorted_rows(cleaned_df, "order_date", "order_time") == [
        (date(2024, 5, 13), "15:00:00")
    ]
