"""Calendar attributes of dates and hours, independent of locale and time zone."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    floor,
    get,
    lit,
    lpad,
    quarter,
    when,
)

MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12

# Inclusive start and end hours for each time band of the trading day.
TimeBands = Mapping[str, tuple[int, int]]
TIME_BANDS: TimeBands = {"morning": (5, 11), "afternoon": (12, 14), "evening": (15, 20)}


def _name_at_index(names: Sequence[str], index: Column) -> Column:
    return get(lit(list(names)), index)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (0 = Monday)."""
    return _name_at_index(DAY_NAMES, weekday)


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= DAY_NAMES.index("Saturday")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "cal_year": F.year(date).cast("bigint"),
        "cal_quarter": quarter(date).cast("bigint"),
        "month_name": _name_at_index(
            [name[:3] for name in MONTH_NAMES], F.month(date) - 1
        ),
        "day_of_month": dayofmonth(date).cast("bigint"),
        "day_name": weekday_name(F.weekday(date)),
    }


def month_index(date: Column | str) -> Column:
    """Return months since January of year 0 as a cheap grouping key. Subtract 12 to go back one year."""
    return F.year(date) * MONTHS_PER_YEAR + F.month(date) - 1


def month_label(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    year = floor(index / MONTHS_PER_YEAR).cast("string")
    month = (index % MONTHS_PER_YEAR + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def time_band(
    hour: Column, bands: TimeBands = TIME_BANDS, default: str = "night"
) -> Column:
    """Return the name of the first band containing the hour, or ``default`` if none matches."""
    band_labels = [
        when(hour.between(start, end), name) for name, (start, end) in bands.items()
    ]
    return coalesce(*band_labels, lit(default))
