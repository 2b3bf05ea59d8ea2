"""Tests for reading Excel workbooks. The corrupt files are synthetic."""

import random
import re

import pytest

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tests.workbook_files import (
    HEADERS,
    SPREADSHEET_NS,
    RawCellXml,
    read_archived_workbooks,
    make_sheet_row,
    build_sheet_xml,
    make_styled_cell,
    workbook,
    write_files,
)
from tillstar.quality.null_markers import audit_null_markers
from tillstar.quality.screening import screen_workbooks
from tillstar.schema import CELL_COLUMNS, FACT_EXPORTS
from tillstar.sources import queries
from tillstar.sources.files import decode_restored_path, read_files, restore_files
from tillstar.sources.workbooks import validate_structure, scan_sheets


def make_files_df(spark, files: dict[str, bytes]):
    return make_df(spark, files.items(), FACT_EXPORTS)


def test_structure_validation_reports_first_matching_status_per_file(spark, tmp_path):
    valid_xlsx = workbook([HEADERS, make_sheet_row()])
    files = {
        "sound.xlsx": valid_xlsx,
        "hub 1/100% + more.xlsx": workbook(
            [[f" {name}\t" for name in HEADERS] + ["", " "], make_sheet_row(), [1]]
        ),
        "cut.xlsx": valid_xlsx[:-30],
        "flipped.xlsx": valid_xlsx.replace(b"Latte", b"Lotte"),
        "text.xlsx": b"no workbook",
        "empty.xlsx": b"",
        "unclosed.xlsx": workbook(
            build_sheet_xml([HEADERS, make_sheet_row()]).removesuffix("</worksheet>")
        ),
        "misnamed.xlsx": workbook([HEADERS, make_sheet_row()], name="salesdata"),
        "doubled.xlsx": workbook([["x", "Store ", "Store", "x", "x"], [1]]),
        "lacking.xlsx": workbook(
            [[name for name in HEADERS if name not in ("Cost", "Hour")] + ["cost"], [1]]
        ),
        "lowered.xlsx": workbook([None, HEADERS]),
        "headings.xlsx": workbook([HEADERS, [RawCellXml(' s="1"/>')]]),
    }
    assert_same_rows(
        validate_structure(read_files(spark, write_files(tmp_path, files))),
        [
            ("sound.xlsx", "ok", None, 1),
            ("hub 1/100% + more.xlsx", "ok", None, 2),
            *[
                (f"{name}.xlsx", "unreadable", None, None)
                for name in ("cut", "flipped", "text", "empty", "unclosed")
            ],
            ("misnamed.xlsx", "missing_sheet", None, None),
            ("doubled.xlsx", "duplicate_columns", "Store,x", None),
            ("lacking.xlsx", "missing_columns", "Hour,Cost", None),
            ("lowered.xlsx", "missing_columns", ",".join(HEADERS), None),
            ("headings.xlsx", "no_rows", None, None),
        ],
    )


def test_structure_validation_handles_random_corruption(spark):
    rng = random.Random(8)
    valid_xlsx = workbook([HEADERS, make_sheet_row()])
    central_dir_offset = valid_xlsx.index(b"PK\x01\x02")

    def corrupt_random_byte() -> bytes:
        offset = rng.randrange(rng.choice([0, central_dir_offset]), len(valid_xlsx))
        return valid_xlsx[:offset] + rng.randbytes(1) + valid_xlsx[offset + 1 :]

    statuses = collect_sorted_rows(
        validate_structure(
            make_files_df(spark, {str(i): corrupt_random_byte() for i in range(500)})
        ),
        "status",
    )
    assert len(statuses) == 500 and set(statuses) == {("ok",), ("unreadable",)}


def test_cells_are_read_as_stored(spark):
    shared_strings = [
        "<t>N/A</t>",
        "<r><t>Ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh>",
        "<t>a_x000D_b_x005F_x000D_</t>",
    ]
    expected_by_cell = {
        RawCellXml(' t="s"><v>0</v></c>'): "N/A",
        RawCellXml(' t="s"><v>1</v></c>'): "Rich ",
        RawCellXml(' t="s"><v>2</v></c>'): "a\rb_x000D_",
        RawCellXml(' t="str"><f>A1</f><v>worked out</v></c>'): "worked out",
        RawCellXml("><f>1+1</f><v>2.50</v></c>"): "2.50",
        RawCellXml(' t="b"><v>0</v></c>'): "FALSE",
        RawCellXml(' t="e"><v>#N/A</v></c>'): None,
        make_styled_cell("date", 45292): "45292",
        " a & b ": " a & b ",
        None: None,
    }
    content = workbook(
        [HEADERS, *[make_sheet_row(product=cell) for cell in expected_by_cell]],
        "Lines",
        shared_strings,
    )
    files_df = make_files_df(spark, {"a": content})

    def read_products(**options) -> list:
        return [
            row.product
            for row in scan_sheets(files_df, "Lines", **options)
            .rows.orderBy("source_row")
            .collect()
        ]

    assert read_products() == list(expected_by_cell.values())
    assert read_products(null_values=["N/A"]) == [
        None,
        *list(expected_by_cell.values())[1:],
    ]


@pytest.mark.parametrize(
    ("from_1904", "day"), [(False, "2024-01-01"), (True, "2028-01-02")]
)
def test_date_and_time_types_are_inferred_from_number_formats(spark, from_1904, day):
    expected_by_cell = {
        make_styled_cell("date", 45292): ("datetime", f"{day}T00:00:00.000"),
        make_styled_cell("moment", 45292.7500001): ("datetime", f"{day}T18:00:00.009"),
        make_styled_cell("clock", 0.9999999999): ("time", "00:00:00.000"),
        make_styled_cell("elapsed", -1.5): ("duration", "-129600.000"),
        make_styled_cell("amount", 0.25): ("number", "0.25"),
        make_styled_cell("date", 1e30): (None, None),
        RawCellXml(' t="b"><v>1</v></c>'): ("bool", "TRUE"),
        "45292": ("text", "45292"),
        None: (None, None),
    }
    sheet_rows = [
        make_sheet_row(order_date=cell, order_time=cell) for cell in expected_by_cell
    ]
    rows_df = scan_sheets(
        make_files_df(
            spark, {"a": workbook([HEADERS, *sheet_rows], from_1904=from_1904)}
        )
    ).rows
    actual = [
        (row.order_date, row.order_time)
        for row in rows_df.orderBy("source_row").collect()
    ]
    assert actual == [(expected, expected) for expected in expected_by_cell.values()]


def test_columns_are_matched_by_header_and_interior_blank_rows_are_preserved(spark):
    def reorder_columns(row: list, extra_cell: str) -> list:
        return [*[None] * 20, extra_cell, *reversed(row)]

    style_only_row = [RawCellXml(' s="1"/>')]
    sheet = [
        reorder_columns(HEADERS, "Year"),
        None,
        reorder_columns(make_sheet_row(), "1999"),
        style_only_row,
        None,
        ["a note"],
    ]
    rows_df = scan_sheets(
        make_files_df(spark, {"a": workbook([*sheet, None, style_only_row])})
    ).rows
    blank_rows = [(row_number, None, None) for row_number in (2, 4, 5, 6)]
    assert_same_rows(
        rows_df.select("source_row", "order_id", "customer_type"),
        [(3, "1", "New"), *blank_rows],
    )


@pytest.mark.parametrize("last_row", [20, 1199])
def test_sheet_parsing_is_consistent_across_sizes_and_xml_variants(spark, last_row):
    row_numbers = range(2, last_row + 1)
    anchor_xml = (
        '<controls xmlns:xdr="urn:drawing"><from><xdr:row>1</xdr:row></from></controls>'
    )
    all_rows = [
        HEADERS,
        *[make_sheet_row(order_id=row_number) for row_number in row_numbers],
    ]
    sparse_xml = build_sheet_xml(
        [row if row_number % 7 else None for row_number, row in enumerate(all_rows, 1)]
    )
    prefixed_xml = re.sub("<(/?)", r"<\1x:", sparse_xml).replace(
        f'xmlns="{SPREADSHEET_NS}"', f'xmlns:x="{SPREADSHEET_NS}"'
    )
    sheets = {
        "plain": sparse_xml,
        "prefixed": prefixed_xml,
        "commented": sparse_xml.replace('<row r="5', '<!-- </row> --><row r="5'),
        "with a button": sparse_xml.replace(
            "</sheetData>",
            f"</sheetData>{anchor_xml}<!-- </row> --><x><![CDATA[</row>]]></x>",
        ),
        "with character data": sparse_xml.replace("Latte", "<![CDATA[</row>]]>"),
        "wide characters": sparse_xml.encode("utf-16"),
        "unnumbered": build_sheet_xml(all_rows, numbered=False),
        "damaged": sparse_xml.replace(
            f'<row r="{last_row}">', f'<row r="{last_row}"><c>'
        ),
    }
    scan = scan_sheets(
        make_files_df(spark, {name: workbook(sheet) for name, sheet in sheets.items()})
    )
    assert collect_sorted_rows(scan.skipped) == [("damaged", "unreadable", None)]
    assert_same_rows(
        scan.rows.select("source_file", "source_row", "order_id"),
        [
            (
                name,
                row_number,
                str(row_number) if row_number % 7 or name == "unnumbered" else None,
            )
            for name in sheets.keys() - {"damaged"}
            for row_number in row_numbers
        ],
    )


def test_archived_file_names_round_trip_through_restore(spark, output):
    short_names = (
        "_hidden",
        ".dot",
        "../up",
        "a/b",
        "a+/b",
        "50% +:?.gz",
        "\N{CROISSANT}",
        "x._COPYING_",
    )
    files = {
        name: name.encode()
        for name in (*short_names, "売上" * 100, "_" * 200, "_" * 401)
    }
    restore_files(make_files_df(spark, files | {"empty": b""}), output)
    restored_df = read_files(spark, output)
    assert dict(
        restored_df.select(
            decode_restored_path(restored_df.source_file), "file_bytes"
        ).collect()
    ) == files | {"empty": b""}


def test_file_added_after_listing_is_not_reported_as_empty(spark, tmp_path):
    files_df = read_files(spark, write_files(tmp_path, {"a": b"x", "empty": b""}))
    write_files(tmp_path, {"late": b"x"})
    assert collect_sorted_rows(files_df) == [("a", b"x"), ("empty", b"")]


def test_missing_directory_error_includes_path(spark, output):
    with pytest.raises(FileNotFoundError, match=re.escape(output)):
        read_files(spark, output)


def test_sample_workbooks_match_sequential_reference_reader(spark, data_dir):
    expected_statuses, expected_rows = read_archived_workbooks(data_dir)
    assert_same_rows(
        queries.check_workbook_structure(spark, data_dir), expected_statuses
    )

    def flatten_row(row: dict) -> list:
        values = [
            row[column] for column in ("source_file", "source_row", *CELL_COLUMNS)
        ]
        return [
            field
            for value in values
            for field in (value.values() if isinstance(value, dict) else [value])
        ]

    assert_same_rows(
        queries.scan_workbooks(spark, data_dir), map(flatten_row, expected_rows)
    )


def test_null_marker_audit_predicts_rejected_workbooks(spark):
    sheets = {
        "sizes": [
            *[make_sheet_row(product_size="N/A")] * 6,
            make_sheet_row(order_hour="nan", city=" N/A", store="none"),
        ],
        "hours": [make_sheet_row(order_hour="NULL")],
        "faulty": [make_sheet_row(order_date="None")],
    }
    files_df = make_files_df(
        spark, {name: workbook([HEADERS, *rows]) for name, rows in sheets.items()}
    )
    assert collect_sorted_rows(audit_null_markers(files_df)) == [
        ("faulty", "order_date", "None", 1, "2", False, 0, 0),
        ("hours", "order_hour", "NULL", 1, "2", False, 0, 0),
        ("sizes", "order_hour", "nan", 1, "8", False, 0, 0),
        ("sizes", "product_size", "N/A", 6, "2, 3, 4, 5, 6", True, 7, 70),
    ]
    ledger_df = screen_workbooks(files_df, null_values=["N/A", "NULL"]).ledger
    assert collect_sorted_rows(ledger_df, "failed_rule") == [
        ("order_date",),
        ("product_size",),
        (None,),
    ]
