"""Parse order dates from date cells, Excel serial dates and text.

Text is normalized to year-month-day with regular expressions and then cast. Unlike trying each
date format in turn, this avoids an exception per failed parse and is independent of session settings.
"""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    find_in_set,
    floor,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

from tillstar.functions.calendar import MONTH_NAMES
from tillstar.functions.numbers import to_number
from tillstar.functions.text import matches_fully

# Epoch (day 0) for Excel serial dates.
SERIAL_EPOCH = date(1899, 12, 30)
# Serial date range for years 1 to 9999 (start inclusive, end exclusive).
SERIAL_START = (date.min - SERIAL_EPOCH).days
SERIAL_END = (date.max - SERIAL_EPOCH).days + 1

YEAR = r"(?!0000)[0-9]{4}"
ISO_DATE = rf"{YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}"
HOUR_MINUTE = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
SECOND = r":[0-5][0-9]"

_Y = rf"(?<y>{YEAR})"
_M = r"(?<m>1[0-2]|0?[1-9])"
_D = r"(?<d>[0-9]{1,2})"

# Supported non-ISO formats in priority order. Month-first falls back to day-first if the month is invalid.
_NUMERIC_DATE_PATTERNS = (
    rf"{_Y}/{_M}/{_D}",
    rf"{_Y}(?<m>[0-9]{{2}})(?<d>[0-9]{{2}})",
    rf"{_M}/{_D}/{_Y}",
    rf"{_D}/{_M}/{_Y}",
)
_NAMED_MONTH_PATTERNS = (
    rf"[A-Za-z]{{3,9}} {_D}, {_Y}",
    rf"{_D}(?: [A-Za-z]{{3}} |-[A-Za-z]{{3}}-){_Y}",
)


def month_number(month_name: Column) -> Column:
    """Return the month number (1-12) for a full or three-letter English month name, ignoring case."""
    valid_names = ",".join(
        [*MONTH_NAMES, *(month[:3] for month in MONTH_NAMES)]
    ).lower()
    position = find_in_set(
        translate(month_name, ascii_uppercase, ascii_lowercase), lit(valid_names)
    )
    return get(lit([None, *range(1, 13), *range(1, 13)]), position)


def date_from_timestamp(moment: Column) -> Column:
    """Cast a date or timestamp column to a date."""
    return moment.cast("date")


def date_from_serial(days: Column) -> Column:
    """Convert an Excel serial to a date, dropping the time-of-day fraction. Return null outside years 1 to 9999."""
    in_range = (days >= SERIAL_START) & (days < SERIAL_END)
    return when(
        in_range,
        date_add(lit(SERIAL_EPOCH.isoformat()).cast("date"), floor(days).cast("int")),
    )


def date_from_text(text: Column) -> Column:
    """Parse a date from trimmed text in a supported format, ignoring any time after an ISO date."""
    iso_text = when(
        matches_fully(text, rf"{ISO_DATE}(?:[ T]{HOUR_MINUTE}{SECOND}(?:\.[0-9]+)?)?"),
        text,
    )
    for pattern in _NUMERIC_DATE_PATTERNS:
        iso_text = iso_text.when(
            matches_fully(text, pattern),
            regexp_replace(text, pattern, "${y}-${m}-${d}"),
        )
    month = month_number(regexp_extract(text, "[A-Za-z]+", 0)).cast("string")
    for pattern in _NAMED_MONTH_PATTERNS:
        iso_text = iso_text.when(
            matches_fully(text, pattern),
            replace(regexp_replace(text, pattern, "${y}-M-${d}"), lit("M"), month),
        )
    return iso_text.try_cast("date")


def date_from_cell(kind: Column, text: Column) -> Column:
    """Parse a date from a worksheet cell, given its cell type and trimmed text."""
    return when(kind == "number", date_from_serial(to_number(text))).when(
        kind.isin("text", "datetime"), date_from_text(text)
    )


def format_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")
