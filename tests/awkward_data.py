"""A small synthetic test dataset with many ties, zeros, gaps and corrupted cells."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import cell, make_fact_line, make_raw_row, write_data_folder

MAX_AMOUNT = "9999999999999999.99"

_STORES = [
    ("STR_001", "Dock", "Arley"),
    ("STR_002", "Dock", "Brill"),
    ("STR_003", 'The "Nook", East', "Brill"),
    ("STR_005", "dock", "Corve"),
    ("STR_006", "Île", "Dunby"),
    ("STR_999", "Unused", "Elton"),
    ("#kiosk", " Kiosk ", ""),
]
_PRODUCTS = [
    ("PRD_0001", "Latte", "Hot", "Large"),
    ("PRD_0002", "Latte", "Hot", "N/A"),
    ("PRD_0003", "Latte", "Cold", "Large"),
    ("PRD_0004", "latte", "hot", "Large"),
    ("PRD_0005", "Two\nLines\r\n\r", "Bake, fresh", "Back\\slash"),
    ("PRD_0006", "\N{HOT BEVERAGE}", "Hot", "Small"),
    ("PRD_0007", "\N{CROISSANT}", "Bake, fresh", "Small"),
    ("PRD_0008", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "Cold", "Small"),
    ("PRD_9999", "Unused", "Other", "Small"),
]
_CITY_REGIONS = [
    ("Arley", "North Shire", "Upland"),
    ("Arley", "North Shire", "Upland"),
    ("Brill", "North Shire", "Lowland"),
    ("Corve", "South Shire", "Lowland"),
    ("Corve", "South Shire", None),
    ("Dunby", None, "Upland"),
    ("ELTON", "South Shire", "Lowland"),
    (None, "Nowhere", "Void"),
]
_FILTER_CASES = [
    {},
    {"date_from": date(2020, 2, 29), "date_to": date(2020, 2, 29)},
    {"date_from": date(2020, 6, 30), "date_to": date(2020, 6, 1)},
    {
        "date_from": date(1, 1, 1),
        "date_to": date(9999, 12, 31),
        "categories": ["Hot", "Hot", None],
    },
    {"date_from": date(2030, 1, 1)},
    {"date_to": date(2019, 12, 15), "stores": ["Dock"]},
    {"customer_types": []},
    {"customer_types": ["Returning"], "payment_methods": ["Cash"]},
    {"cities": [None]},
    {"cities": ["", "Corve"], "customer_types": ["Staff", None]},
    {"payment_methods": ["Voucher"]},
]

_DATES = [
    *[
        cell("text", text)
        for text in (
            "2020-2-29",
            " 13/02/2021",
            "1/2/2021",
            "MAY 5, 2020",
            "5-dEc-2019",
            "20201231",
        )
    ],
    *[cell("number", text) for text in ("44230.99", "60", "-0.5", "4.4e4")],
    cell("datetime", "2021-03-14T02:30:00.5"),
]
_BAD_DATES = [
    None,
    cell("text", None),
    cell(None, "2021-01-01"),
    cell("text", "2021-02-30"),
    cell("number", "1e30"),
]
_TIMES = [
    *[
        cell("text", text)
        for text in (
            "2:30",
            "12:00 am",
            "12:05:09 PM",
            "2021-3-14",
            "2021-3-14T2:30:00.999999",
        )
    ],
    *[cell("duration", text) for text in ("-3600", "0.5", "90001.5")],
    cell("number", "1"),
    cell("time", "23:59:59.9"),
]
_BAD_TIMES = [
    None,
    cell("text", "24:00"),
    cell("bool", "TRUE"),
    cell("number", "1.25"),
    cell("text", " "),
]
_NUMBERS = ["1", " 2.0\t", "1e1", "7.", "-0", "+3"]
_AMOUNTS = [*_NUMBERS, "0.125", "1.015", "-.375", "2.6550000000000002", "1e15"]
_BAD_NUMBERS = [None, "", "$6", "NaN", "1e400", "1e30", "3d"]
_NAMES = [
    "Latte",
    "latte",
    "Lattes",
    "Late",
    "Lat",
    " Latte\N{NO-BREAK SPACE}",
    "Tea",
    "ea",
    "\N{CROISSANT}",
    "x",
]


def write_edge_case_data(folder: Path) -> str:
    rng = random.Random(7)
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(300)]
    return write_data_folder(
        folder,
        fact_sales=_generate_fact_rows(rng),
        sheet_rows=_generate_raw_rows(rng),
        dim_store=_STORES,
        dim_product=_PRODUCTS,
        dim_date=[
            (day, day.year, (day.month + 2) // 3, f"{day:%b}", day.day, f"{day:%A}")
            for day in days
        ],
        city_regions=_CITY_REGIONS,
        slicer_selections=[
            {"selection_id": index, **filters}
            for index, filters in enumerate(_FILTER_CASES)
        ],
    )


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    # Leave a gap in sales from July to September 2020.
    days = [
        day
        for offset in range(470)
        if not 7 <= (day := date(2019, 11, 20) + timedelta(offset)).month <= 9
    ]
    lines = [
        make_fact_line(
            rng.choice([*range(-70, 200), 2**63 - 1, -(2**63)]),
            rng.choice(days),
            order_hour=rng.choice([0, 4, 5, 12, 15, 23, 24, -1]),
            store_id=rng.choice(
                ["STR_001"] * 4 + ["STR_002", "STR_003", "STR_004", "#kiosk"]
            ),
            product_id=f"PRD_{rng.randint(1, 9):04d}",
            quantity=rng.choice([0, 1, 1, 2, 3]),
            unit_price=rng.choice([0, 2, 2, 2]),
            discount=rng.choice([0, 0, "0.10", "-0.05"]),
            revenue=rng.choice([0, 1, 1, -1, 150, "-250.50"]),
            profit=rng.choice([0, 1, -5]),
            payment_method=rng.choice(["Cash", "cash", 'Split, "both"']),
            customer_type=rng.choice(["New", "Returning", "NEW", "Staff"]),
        )
        for _ in range(900)
    ]
    tied = [
        make_fact_line(
            300,
            "2020-02-29",
            store_id=store_id,
            revenue=0,
            quantity=0,
            order_hour=99,
            payment_method="Voucher",
        )
        for store_id in ("STR_005", "STR_006")
    ]
    order_spike = [
        make_fact_line(order_id, "2020-06-06", store_id="STR_003")
        for order_id in range(400, 420)
    ]
    max_revenue_lines = [
        make_fact_line(
            500,
            "2019-11-20",
            store_id="STR_777",
            product_id="PRD_0777",
            revenue=MAX_AMOUNT,
        )
    ] * 12
    return [*lines, *lines[:40], *tied, *order_spike, *max_revenue_lines]


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    def sample_value(valid: list, invalid: list):
        return rng.choice(invalid if rng.random() < 0.03 else valid)

    arrival_offsets = {
        "b.xlsx": 0,
        "B.xlsx": 0,
        "\N{CROISSANT}.xlsx": 1,
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}": 1,
        "late": 80,
    }
    rows = [
        make_raw_row(
            row_number,
            source_file=name,
            received_at=datetime(2021, 3, 14, 2, 30)
            + timedelta(hours=hours, minutes=45 * (row_number % 2)),
            order_id=sample_value([*range(150, 230), 300, 500], [None]),
            order_date=sample_value(_DATES, _BAD_DATES),
            order_time=sample_value(_TIMES, _BAD_TIMES),
            order_hour=rng.choice(["2", "2.0", "0", "24", "23", "x", None]),
            store=sample_value(
                ["Dock", "dock ", "Île", "ÎLE", "New"], [None, "\N{IDEOGRAPHIC SPACE}"]
            ),
            city=sample_value(["Arley", "Brill", "Corve"], [""]),
            category=sample_value(["Hot", "Cold"], [None]),
            product=sample_value(_NAMES, ["\x1f"]),
            product_size=sample_value(["Large", "N/A"], [None]),
            quantity=sample_value(_NUMBERS, [*_BAD_NUMBERS, "1.5", "-2"]),
            revenue=sample_value(_AMOUNTS, _BAD_NUMBERS),
            profit=sample_value(_AMOUNTS, _BAD_NUMBERS),
        )
        for name, hours in arrival_offsets.items()
        for row_number in range(2, 80)
    ]
    resent = [row | {"source_file": "resent.xlsx"} for row in rows[:30]]
    same_file_duplicates = [
        make_raw_row(row_number, source_file="sound.xlsx", order_id=900)
        for row_number in (2, 3)
    ]
    cross_file_duplicates = [
        row | {"source_file": name}
        for name in ("copy.xlsx", "third.xlsx")
        for row in same_file_duplicates
    ]
    return [*rows, *resent, *same_file_duplicates, *cross_file_duplicates]
