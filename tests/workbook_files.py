"""Builders for small test workbooks, and a simple, unoptimized reference workbook reader."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, cell, make_raw_row
from tillstar.catalog import get_sql_definitions
from tillstar.schema import (
    DEFAULT_SHEET,
    SHEET_HEADINGS,
    SHEET_ROWS,
    with_text_order_ids,
)

HEADERS = list(SHEET_HEADINGS)
COLUMN_LETTERS = [
    first + second for first in ("", *ascii_uppercase) for second in ascii_uppercase
]
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Number format for each cell style in the test workbooks: a built-in format ID or a custom format code.
STYLES = {
    "date": 14,
    "clock": 21,
    "elapsed": 46,
    "moment": r"yyyy\-mm\-dd hh:mm",
    "amount": '[Red]0.00 "days"',
}


class RawCellXml(str):
    """Raw XML for a cell's attributes and content: everything after ``<c r="A1"``."""


def make_styled_cell(style: str, value: float) -> RawCellXml:
    return RawCellXml(f' s="{list(STYLES).index(style) + 1}"><v>{value}</v></c>')


def make_sheet_row(**overrides) -> list:
    """Return a valid order line in header order, with the given cell overrides applied."""
    defaults = make_raw_row() | {"order_date": "2024-01-06", "order_time": "08:15:00"}
    return [(defaults | overrides)[column] for column in SHEET_HEADINGS.values()]


def build_sheet_xml(rows: Sequence[Sequence | None], numbered: bool = True) -> str:
    """Build worksheet XML from text, numeric and :class:`RawCellXml` cells, omitting None rows and cells."""

    def serialize_cell(value) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, str):
            return f' t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f"><v>{value}</v></c>"

    body = ""
    for row_number, row in enumerate(rows, 1):
        if row is not None:
            cells = [
                (column, value)
                for column, value in zip(COLUMN_LETTERS, row)
                if value is not None
            ]
            body += f'<row r="{row_number}">{"".join(f'<c r="{column}{row_number}"{serialize_cell(value)}' for column, value in cells)}</row>'
    body = body if numbered else re.sub(r' r="\w+"', "", body)
    return (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    )


def workbook(
    sheet: Sequence | str | bytes,
    name: str = DEFAULT_SHEET,
    shared: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX workbook with an empty first sheet followed by ``sheet``, given as rows or XML.

    ``shared`` holds the XML content of each shared string.
    """
    format_ids = {
        code: 164 + index
        for index, code in enumerate(STYLES.values())
        if isinstance(code, str)
    }
    formats_xml = "".join(
        f"<numFmt numFmtId='{format_id}' formatCode='{code}'/>"
        for code, format_id in format_ids.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_ids.get(code, code)}"/>'
        for code in (0, *STYLES.values())
    )
    parts = {
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            {
                "notes.xml": "worksheet",
                "/xl/sales.xml": "worksheet",
                "styles.xml": "styles",
                "ss.xml": "sharedStrings",
            }
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f'<sheets><sheet name="Notes" r:id="rId0"/><sheet name="{name}" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/notes.xml": build_sheet_xml([]),
        "xl/sales.xml": (
            sheet if isinstance(sheet, (str, bytes)) else build_sheet_xml(sheet)
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>'
        ),
        "xl/ss.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for path, xml in parts.items():
            package.writestr(path, xml)
    return buffer.getvalue()


def _build_relationships_xml(types_by_target: Mapping[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{index}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (target, rel_type) in enumerate(types_by_target.items())
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_archived_workbooks(data_dir: str) -> tuple[list[tuple], list[dict]]:
    """Return the parse status of each workbook in ``data_dir`` and the raw rows of those that parsed."""
    file_statuses, rows = [], []
    for file in pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist():
        status, invalid_columns, lines = _parse_workbook(file["file_bytes"])
        file_statuses.append(
            (
                file["source_file"],
                status,
                ",".join(invalid_columns) or None,
                len(lines) or None,
            )
        )
        source_metadata = {
            "source_file": file["source_file"],
            "received_at": file["received_at"],
        }
        rows += [
            source_metadata | {"source_row": row_number} | line
            for row_number, line in enumerate(lines, 2)
        ]
    return file_statuses, rows


def load_accepted_workbook_rows(
    data_dir: str,
) -> tuple[duckdb.DuckDBPyConnection, list[tuple]]:
    """Load accepted workbooks into an in-memory DuckDB ``sheet_rows`` table.

    Return the connection and the load result of every workbook, including rejected ones.
    """
    file_statuses, rows = read_archived_workbooks(data_dir)
    connection = duckdb.connect()
    sql = get_sql_definitions()
    connection.from_arrow(
        make_arrow_table(rows, with_text_order_ids(SHEET_ROWS))
    ).create("sheet_rows")
    rejected_sql = f"SELECT source_file, failed_rule FROM ({sql['validation_gate']}) WHERE NOT passed"
    load_results = {
        name: ("invalid_rows", rule, 0, None)
        for name, rule in connection.execute(rejected_sql).fetchall()
    }
    connection.execute(
        "DELETE FROM sheet_rows WHERE list_contains(?, source_file)",
        [list(load_results)],
    )
    totals_sql = f"SELECT source_file, count(*), sum(revenue) FROM ({sql['clean_order_lines']}) GROUP BY source_file"
    load_results |= {
        name: ("loaded", None, *totals)
        for name, *totals in connection.execute(totals_sql).fetchall()
    }
    return connection, [
        (name, *load_results.get(name, (status, None, 0, None)))
        for name, status, *_ in file_statuses
    ]


def _parse_workbook(content: bytes) -> tuple[str, list[str], list[dict]]:
    try:
        cells = _read_cells(zipfile.ZipFile(io.BytesIO(content)))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        return "unreadable", [], []
    if cells is None:
        return "missing_sheet", [], []
    header_cells = [
        (text.strip(), column)
        for (row, column), (text, _) in cells.items()
        if row == 1 and text.strip()
    ]
    column_by_header = dict(header_cells)
    if duplicates := sorted(
        {
            header
            for header, column in header_cells
            if column_by_header[header] != column
        }
    ):
        return "duplicate_columns", duplicates, []
    if missing := [header for header in HEADERS if header not in column_by_header]:
        return "missing_columns", missing, []
    lines = []
    for row in range(2, max(cells)[0] + 1):
        lines.append({})
        for header, name in SHEET_HEADINGS.items():
            text, typed_cell = cells.get(
                (row, column_by_header[header]), (None, cell(None, None))
            )
            lines[-1][name] = (
                typed_cell if name in ("order_date", "order_time") else text
            )
    return "ok" if lines else "no_rows", [], lines


def _read_cells(
    package: zipfile.ZipFile,
) -> dict[tuple[int, str], tuple[str, dict]] | None:
    """Map (row, column letters) to (raw text, typed cell) for populated cells, or return None if the sheet is missing."""

    def find_elements(part: str, xpath: str) -> list[ElementTree.Element]:
        return (
            ElementTree.fromstring(package.read(part)).findall(xpath)
            if part in package.namelist()
            else []
        )

    workbook_root = ElementTree.fromstring(package.read("xl/workbook.xml"))
    if (sheet := workbook_root.find(f".//{{*}}sheet[@name='{DEFAULT_SHEET}']")) is None:
        return None
    (relationship,) = find_elements(
        "xl/_rels/workbook.xml.rels",
        f"*[@Id='{sheet.get(f'{{{_OFFICE_RELS_NS}}}id')}']",
    )
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook_root.findall("{*}workbookPr")
    )
    shared_strings = [
        "".join(item.itertext())
        for item in find_elements("xl/sharedStrings.xml", "{*}si")
    ]
    format_codes = {"14": "yy", "21": "h", "22": "yy", "46": "[h]"}
    format_codes |= {
        fmt.get("numFmtId"): fmt.get("formatCode")
        for fmt in find_elements("xl/styles.xml", ".//{*}numFmt")
    }
    styles = [
        format_codes.get(style.get("numFmtId"), "")
        for style in find_elements("xl/styles.xml", "{*}cellXfs/*")
    ] or [""]

    cells = {}
    for element in find_elements(
        "xl/" + relationship.get("Target").removeprefix("/xl/"), ".//{*}c"
    ):
        cell_type = element.get("t", "n")
        text = element.findtext("{*}v")
        if cell_type == "e" or (text is None and cell_type != "inlineStr"):
            continue
        if cell_type == "n":
            typed_cell = _parse_formatted_number(
                text, styles[int(element.get("s", 0))], from_1904
            )
        elif cell_type == "b":
            typed_cell = cell("bool", "TRUE" if text == "1" else "FALSE")
        elif cell_type == "inlineStr":
            typed_cell = cell("text", "".join(element.itertext()))
        else:
            typed_cell = cell(
                "text", shared_strings[int(text)] if cell_type == "s" else text
            )
        column, row = re.fullmatch(r"(\D+)(\d+)", element.get("r")).groups()
        cells[int(row), column] = (
            text if cell_type == "n" else typed_cell["cell"],
            typed_cell,
        )
    return cells


def _parse_formatted_number(raw_value: str, format_code: str, from_1904: bool) -> dict:
    if "y" not in format_code and "h" not in format_code:
        return cell("number", raw_value)
    elapsed = timedelta(milliseconds=round(float(raw_value) * 86_400_000))
    if "[h]" in format_code:
        return cell("duration", f"{elapsed.total_seconds():.3f}")
    timestamp = (
        (datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)) + elapsed
    ).isoformat("T", "milliseconds")
    return (
        cell("datetime", timestamp)
        if "y" in format_code
        else cell("time", timestamp.partition("T")[2])
    )
