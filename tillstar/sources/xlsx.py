"""Low-level XLSX decoding that Spark has no built-in for: unzipping the workbook and parsing its XML.

It runs on the executors and emits raw cell values. Headers, columns, blank rows and dates
are handled by Spark in :mod:`tillstar.sources.workbooks`.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

from tillstar.workers import register_module_by_value

register_module_by_value(__name__)

# One row per stored sheet row below the header. A gap after ``previous_row`` marks rows that the file omits.
# Then one trailer row per file: a null source_row, the headers as cells, and the last three fields.
DECODED_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "source_row": pa.int64(),
        "previous_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "problem": pa.string(),
        "last_row": pa.int64(),
        "counts_from_1904": pa.bool_(),
    }
)

_ROWS_PER_BATCH = 5_000
_XML_CHUNK_BYTES = 2**16
_MAX_SHEET_ROWS = 1_048_576
_MAX_SHEET_COLUMNS = 16_384
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The built-in Office Open XML number formats for dates, times and durations.
_BUILT_IN_FORMATS = {
    **dict.fromkeys(
        (14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)), "datetime"
    ),
    **dict.fromkeys((18, 19, 20, 21, 32, 33, 34, 35, 45, 47), "time"),
    46: "duration",
}


def decode_workbooks(
    sheet_name: str, with_rows: bool, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (name, bytes) into :data:`DECODED_SCHEMA` batches of up to ``_ROWS_PER_BATCH`` rows."""
    rows = (
        row
        for batch in files
        for file in zip(*batch.columns)
        for row in _decode_workbook(sheet_name, *(value.as_py() for value in file))
        if with_rows or "source_row" not in row
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(DECODED_SCHEMA))
        )


def _decode_workbook(
    sheet_name: str, source_file: str, content: bytes
) -> Iterator[dict]:
    trailer = {"source_file": source_file, "cells": [], "last_row": 1}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            if any(
                part.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
                for part in package.infolist()
            ):
                raise zipfile.BadZipFile("no workbook is compressed this way")
            if package.testzip():
                raise zipfile.BadZipFile("checksum mismatch")
            book_part = _read_relationships(package, "")["officeDocument"]
            book = ElementTree.fromstring(package.read(book_part))
            parts = _read_relationships(package, book_part)
            sheets = {
                sheet.get("name"): _get_relationship_id(sheet)
                for sheet in book.iterfind("{*}sheets/{*}sheet")
            }
            if sheet_name not in sheets:
                yield trailer | {"problem": "missing_sheet"}
                return
            properties = book.find("{*}workbookPr")
            trailer["counts_from_1904"] = properties is not None and properties.get(
                "date1904"
            ) in ("1", "true")

            reader = _CellReader(package, parts)
            for previous_row, row_number, row in _iter_sheet_rows(
                package, parts[sheets[sheet_name]]
            ):
                values, kinds = reader.values(row)
                if values:
                    trailer["last_row"] = row_number
                if row_number == 1:
                    trailer["cells"] = list(
                        map(values.get, range(max(values, default=-1) + 1))
                    )
                    continue
                columns = range(len(trailer["cells"]))
                fields = {
                    "cells": list(map(values.get, columns)),
                    "kinds": list(map(kinds.get, columns)),
                }
                yield {
                    "source_file": source_file,
                    "source_row": row_number,
                    "previous_row": previous_row,
                    **fields,
                }
    except _CORRUPT_FILE_ERRORS:
        trailer["problem"] = "unreadable"
    yield trailer


def _get_relationship_id(sheet: Element) -> str | None:
    return next((value for key, value in sheet.items() if key.endswith("}id")), None)


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _iter_sheet_rows(
    package: zipfile.ZipFile, sheet_part: str
) -> Iterator[tuple[int, int, Element]]:
    """Yield (previous row number, row number, element) for each stored row, inferring omitted row numbers."""
    row_number = 0
    for row in _iter_row_elements(package, sheet_part):
        previous_row = row_number
        row_number = int(row.get("r", row_number + 1))
        if not previous_row < row_number <= _MAX_SHEET_ROWS:
            raise ValueError(f"row {row_number} is out of place")
        yield previous_row, row_number, row


def _iter_row_elements(package: zipfile.ZipFile, sheet_part: str) -> Iterator[Element]:
    """Stream a sheet's row elements as it is decompressed, discarding yielded rows to bound memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(sheet_part) as stream:
        while chunk := stream.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            for rows in document.iterfind("{*}worksheet/{*}sheetData"):
                # The last row may not be fully parsed yet.
                yield from rows[:-1]
                del rows[:-1]
    parser.close()
    yield from document.iterfind("{*}worksheet/{*}sheetData/*")


class _CellReader:
    """Resolves cells against the shared strings and styles of their workbook."""

    def __init__(self, package: zipfile.ZipFile, parts: dict[str, str]):
        strings, styles = (
            (
                ElementTree.fromstring(package.read(parts[part_type]))
                if part_type in parts
                else Element(part_type)
            )
            for part_type in ("sharedStrings", "styles")
        )
        self._strings = [_text(item) for item in strings.iterfind("{*}si")]
        self._number_kinds = _number_kinds(styles)
        self._columns: dict[str, int] = {}

    def values(self, row: Element) -> tuple[dict[int, str], dict[int, str]]:
        """Return the text and kind of each non-empty cell, keyed by zero-based column index."""
        namespace = row.tag.removesuffix("row")
        values = {}
        kinds = {}
        column = -1
        value_tag = f"{namespace}v"
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            column = (
                self._column(address.rstrip("0123456789")) if address else column + 1
            )
            if cell_type == "n" and text:
                values[column], kinds[column] = text, self._number_kinds.get(
                    cell.get("s", "0"), "number"
                )
            elif cell_type == "s" and text:
                values[column], kinds[column] = self._strings[int(text)], "text"
            elif (
                cell_type == "inlineStr"
                and (item := cell.find(f"{namespace}is")) is not None
            ):
                values[column], kinds[column] = _text(item), "text"
            elif cell_type == "b" and text:
                values[column], kinds[column] = (
                    "TRUE" if text in ("1", "true") else "FALSE"
                ), "bool"
            elif cell_type in ("str", "d") and text is not None:
                values[column], kinds[column] = text, "text"
        return values, kinds

    def _column(self, letters: str) -> int:
        if letters not in self._columns:
            number = sum(
                26**power * (ord(letter) - ord("A") + 1)
                for power, letter in enumerate(reversed(letters))
            )
            if not 1 <= number <= _MAX_SHEET_COLUMNS:
                raise ValueError(f"no such column: {letters}")
            self._columns[letters] = number - 1
        return self._columns[letters]


def _text(item: Element) -> str:
    """Extract plain or rich text without phonetic hints, unescaping control characters such as ``_x000D_``."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return (
        re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _number_kinds(styles: Element) -> dict[str, str]:
    """Map each cell style index to the kind of its numeric values: number, datetime, time or duration."""
    formats = _BUILT_IN_FORMATS | {
        int(custom.attrib["numFmtId"]): _classify_number_format(
            custom.attrib["formatCode"]
        )
        for custom in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    cell_xfs = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index): formats.get(int(style.get("numFmtId", 0)), "number")
        for index, style in enumerate(cell_xfs)
    }


def _classify_number_format(format_code: str) -> str:
    tokens = re.sub(
        r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]|general', "", format_code.lower()
    ).partition(";")[0]
    for kind, symbols in (
        ("duration", "["),
        ("datetime", "yd"),
        ("time", "hs"),
        ("datetime", "m"),
    ):
        if any(symbol in tokens for symbol in symbols):
            return kind
    return "number"
