"""Parse order times from time cells, durations, day fractions and text into seconds since midnight."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    lpad,
    pmod,
    rint,
    substring_index,
    when,
)

from tillstar.functions.dates import HOUR_MINUTE, ISO_DATE, SECOND
from tillstar.functions.numbers import to_number
from tillstar.functions.text import matches_fully

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_FRACTIONAL_SECOND = rf"{SECOND}(?:\.[0-9]{{1,6}})?"
_TIME_24H_PATTERN = rf"{HOUR_MINUTE}(?:{_FRACTIONAL_SECOND})?"
_TIME_12H_PATTERN = rf"(?:1[0-2]|0?[1-9]):[0-5][0-9](?:{SECOND})? [AaPp][Mm]"
_DATETIME_PATTERN = rf"{ISO_DATE}(?:[ T]{HOUR_MINUTE}{_FRACTIONAL_SECOND})?"
_ANCHOR_DATE = "0001-01-01"


def time_from_timestamp(moment: Column) -> Column:
    """Extract the time of day from a timestamp or ISO string, truncating fractional seconds."""
    elapsed = moment.try_cast("timestamp_ntz") - lit(_ANCHOR_DATE).cast("timestamp_ntz")
    return elapsed.cast("bigint") % SECONDS_PER_DAY


def time_from_duration(seconds: Column) -> Column:
    """Convert finite seconds to a time of day, rounding half to even and wrapping at 24 hours (-3600 is 23:00)."""
    return pmod(rint(seconds), float(SECONDS_PER_DAY)).cast("bigint")


def time_from_fraction(fraction: Column) -> Column:
    """Convert a day fraction in [0, 1] to a time of day, wrapping 1 to midnight."""
    return when(fraction.between(0, 1), time_from_duration(fraction * SECONDS_PER_DAY))


def _parse_clock_time(time_text: Column) -> Column:
    return time_from_timestamp(concat(lit(f"{_ANCHOR_DATE} "), time_text))


def time_from_text(text: Column) -> Column:
    """Parse the time of day from trimmed text: a 24-hour or 12-hour time, or an ISO date with an optional time."""
    noon = SECONDS_PER_DAY // 2
    pm_offset = when(text.rlike("[Pp]"), noon).otherwise(0)
    return (
        when(matches_fully(text, _TIME_24H_PATTERN), _parse_clock_time(text))
        .when(
            matches_fully(text, _TIME_12H_PATTERN),
            _parse_clock_time(substring_index(text, " ", 1)) % noon + pm_offset,
        )
        .when(matches_fully(text, _DATETIME_PATTERN), time_from_timestamp(text))
    )


def time_from_cell(kind: Column, text: Column) -> Column:
    """Parse the time of day from a worksheet cell, given its type and trimmed text."""
    number = to_number(text)
    return (
        when(kind.isin("text", "time", "datetime"), time_from_text(text))
        .when(kind == "number", time_from_fraction(number))
        .when(kind == "duration", time_from_duration(number))
    )


def hour_of_time(seconds: Column) -> Column:
    """Extract the hour (0 to 23) from seconds since midnight."""
    return floor(seconds / SECONDS_PER_HOUR)


def format_time(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (hour_of_time(seconds), floor(seconds / 60) % 60, seconds % 60)
    hour, minute, second = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hour, lit(":"), minute, lit(":"), second)
