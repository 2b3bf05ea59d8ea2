"""Recover manually entered dates and times in formats the load does not accept.

The format of each value is inferred from its tokens, such as the month name and the year, rather
than matched against a list. Missing date components are never guessed, so "March 2021" yields no
date, and text with unrecognised leftover tokens is marked unreadable. Time zones are ignored
because tills record local time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillstar.functions.calendar import DAY_NAMES
from tillstar.functions.dates import ISO_DATE, month_number
from tillstar.functions.text import matches_fully, trim_text
from tillstar.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, format_time
from tillstar.operators.staging import with_pushdown_barrier, isolate_codegen
from tillstar.quality.cells import clean_cells
from tillstar.schema import ROW_KEY_COLUMNS, TEXT

# Two-digit years at or above this value map to the 1900s, as in POSIX.
_TWO_DIGIT_YEAR_PIVOT = 69

_AM_PM_PATTERN = r"\s*[ap]\.?m\b\.?"
_TIME_PATTERN = (
    rf"(?<![\d:])\d{{1,2}}:\d{{1,2}}(?::\d{{1,2}}(?:[.,]\d+)?)?(?![\d:])(?:{_AM_PM_PATTERN})?"
    rf"|(?<![\d.:])\d{{1,2}}(?:\.\d\d){{0,2}}(?:\s*o'?clock)?{_AM_PM_PATTERN}"
    r"|(?<![\d.:])\d{1,2}\s*(?:h\s?\d\d\b|h\b|o'?clock)"
)
_ZONED_TIME_PATTERN = (
    rf"(?:{_TIME_PATTERN})(?:\s*(?:z|utc|gmt|[acemnp][sd]t)\b)?(?:\s*[+-]\d\d:?\d\d\b)?"
)
_WEEKDAY_PATTERN = "|".join(
    [*DAY_NAMES, *(name[:3] for name in DAY_NAMES), "tues", "thur", "thurs"]
).lower()

# Normalisation rules, applied first and in this order, so the patterns above need to match fewer variants.
_REWRITES = (
    (r"(?U)\s+", " "),
    (r"\b(?:utc|gmt) ?[+-]\d\d?(?::?\d\d)?\b", " "),
    (r"\b(?:12 )?(?:noon|midday)\b", "12:00"),
    (r"\b(?:12 )?midnight\b", "0:00"),
    (r"(?<![a-z])sept(?![a-z])", "sep"),
    (r"\b(\d{4})(\d\d)(\d\d)[t ]?(\d\d):?(\d\d):?(\d\d)(?!\d)", "$1-$2-$3 $4:$5:$6"),
    (r"\b(\d{4})(\d\d)(\d\d)\b", "$1-$2-$3"),
    (r"\b(\d\d)(\d\d) ?(?:h|hrs|hours)\b", "$1:$2"),
    (r"(?<=\d)t(?=\d)", " "),
    (rf"(?<=\d)(?:st|nd|rd|th)\b|\b(?:{_WEEKDAY_PATTERN}|the|of|on|at)\b", " "),
)
_TIME_SUFFIX_PATTERN = r"((?:[:.]\d\d){0,2}(?: ?o'?clock)?)"
# Applied next, to times only, to normalise AM/PM phrases and relative times such as "half past".
_TIME_REWRITES = (
    (r"\b(?:in +|this )?morning\b", "am"),
    (r"\b(?:in +|this )?(?:afternoon|evening)\b", "pm"),
    (
        rf"(?<![\d:.])(0?[6-9]|1[01]){_TIME_SUFFIX_PATTERN} +(?:in +|to)?night\b",
        "$1$2 pm",
    ),
    (rf"(?<![\d:.])(0?[1-5]|12){_TIME_SUFFIX_PATTERN} +(?:in +|to)?night\b", "$1$2 am"),
    (r"(?<=\d) ?([ap])(?![a-z]|\.m)", "$1m"),
    (r"\A *([ap])\.?m\b\.?(.+)", "$2 $1m"),
    (r"\bhalf past\b", "30 past"),
    (r"\b(?:a )?quarter\b", "15"),
    (r"\b((?:past|after|to|before) \d\d?) *\z", "$1 o'clock"),
)
# "9 to 10" could be a range, so offsets before the hour require the word "minutes" unless they are 15, 20 or 25.
_MINUTES_LOOKAHEAD = r"(?=\d\d? (?:min|past|after)|(?:15|20|25) )"
_RELATIVE_MINUTES_PATTERN = (
    rf"\A *{_MINUTES_LOOKAHEAD}([0-5]?\d)(?: min(?:ute)?s?)? (past|after|to|before) "
)


def recover_dates_and_times(raw_df: DataFrame) -> DataFrame:
    """Parse each row's date and time, labelling each format as ``listed``, ``inferred`` or ``unreadable``."""
    columns = []
    for part in ("date", "time"):
        parsed = col(f"order_{part}")
        inferred = col(f"inferred_{part}")
        status = (
            when(parsed.isNotNull(), "listed")
            .when(inferred.isNotNull(), "inferred")
            .otherwise("unreadable")
        )
        columns += [
            coalesce(parsed, inferred).alias(f"order_{part}"),
            status.alias(f"{part}_layout"),
        ]
    parsed_df = _parse_with_fallback(
        raw_df.select(*ROW_KEY_COLUMNS, "order_date", "order_time")
    )
    return parsed_df.select(*[f"sent.{column}" for column in ROW_KEY_COLUMNS], *columns)


def with_recovered_cells(raw_df: DataFrame) -> DataFrame:
    """Rewrite inferred dates and times in the raw rows as ISO strings so that they pass validation."""
    raw_struct = col("sent")
    for part in ("date", "time"):
        column = f"order_{part}"
        iso_text = col(f"inferred_{part}").cast("string")
        if isinstance(raw_df.schema[column].dataType, StructType):
            raw_struct = raw_struct.withField(
                f"{column}.cell", coalesce(iso_text, f"sent.{column}.cell")
            )
        elif raw_df.schema[column].dataType == TEXT:
            raw_struct = raw_struct.withField(
                column, coalesce(iso_text, f"sent.{column}")
            )
    return (
        _parse_with_fallback(raw_df).select(raw_struct.alias("sent")).select("sent.*")
    )


def _parse_with_fallback(raw_df: DataFrame) -> DataFrame:
    """Parse dates and times with the accepted formats, falling back to inference. ``sent`` holds the raw row."""
    columns = ["order_date", "order_time"]
    text_columns = [
        _extract_cell_text(raw_df, column).alias(f"{column}_text") for column in columns
    ]
    parsed_df = clean_cells(
        raw_df.select(struct("*").alias("sent"), *columns, *text_columns), columns
    )
    dates_df = _infer_dates(
        parsed_df.withColumn("order_date_text", _normalise_unparsed_text("order_date")),
        "order_date_text",
    )
    return with_pushdown_barrier(
        _infer_times(dates_df.withColumnRenamed("date", "inferred_date"))
    )


def _extract_cell_text(raw_df: DataFrame, column: str) -> Column:
    value = col(column)
    is_cell_struct = isinstance(raw_df.schema[column].dataType, StructType)
    return (
        when(value["kind"] == "text", value["cell"])
        if is_cell_struct
        else value.cast("string")
    )


def _normalise_unparsed_text(column: str) -> Column:
    return _apply_rewrites(
        when(col(column).isNull(), lower(trim_text(col(f"{column}_text")))), _REWRITES
    )


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return isolate_codegen(text)


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    century = (
        when(length(year) != 2, "")
        .when(year >= str(_TWO_DIGIT_YEAR_PIVOT), "19")
        .otherwise("20")
    )
    iso_text = concat(century, year, lit("-"), month, lit("-"), day)
    return regexp_substr(iso_text, lit(rf"\A{ISO_DATE}\z")).try_cast("date")


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\d+"), 0)


def _infer_dates(df: DataFrame, column: str) -> DataFrame:
    """Add ``left``, the text with times removed, and ``date``, inferred from that entire remainder."""
    date_text = col("left")
    tokens_df = (
        df.withColumn(
            "left", isolate_codegen(regexp_replace(column, _ZONED_TIME_PATTERN, " "))
        )
        .withColumn("numbers", isolate_codegen(_extract_numbers(date_text)))
        .withColumn("word", isolate_codegen(regexp_replace(date_text, "[^a-z]", "")))
        .withColumn("month", isolate_codegen(month_number(col("word")).cast("string")))
    )
    first, second, third = (get("numbers", index) for index in range(3))
    month = col("month")
    number_count = array_size("numbers")
    is_year_first = length(first) == 4
    year_month_day = (
        when(col(column).startswith("-"), None)
        .when(
            month.isNotNull() & (number_count == 2) & is_year_first,
            array(first, month, second),
        )
        .when(month.isNotNull() & (number_count == 2), array(second, month, first))
        .when((col("word") != "") | (number_count != 3), None)
        .when(is_year_first, col("numbers"))
        .when(matches_fully(first, "0?[1-9]|1[0-2]"), array(third, first, second))
        .otherwise(array(third, second, first))
    )
    return (
        tokens_df.withColumn("numbers", isolate_codegen(year_month_day))
        .withColumn("date", isolate_codegen(_try_make_date(first, second, third)))
        .drop("numbers", "word", "month")
    )


def _infer_times(df: DataFrame) -> DataFrame:
    """Add ``inferred_time`` where the text consists of exactly one time, with an optional time zone and date."""
    text = col("order_time_text")
    time_match = col("clock")
    offset = col("shift")
    normalised_df = with_pushdown_barrier(
        df.withColumn("order_time_text", _normalise_unparsed_text("order_time"))
    )
    normalised_df = with_pushdown_barrier(
        normalised_df.withColumn(
            "order_time_text", _apply_rewrites(text, _TIME_REWRITES)
        )
    )
    offset_minutes, direction = (
        regexp_extract(text, _RELATIVE_MINUTES_PATTERN, group) for group in (1, 2)
    )
    offset_seconds = offset_minutes.try_cast("int") * when(
        direction.isin("to", "before"), -60
    ).otherwise(60)
    remainder = regexp_replace(text, _RELATIVE_MINUTES_PATTERN, "")
    normalised_df = normalised_df.withColumns(
        {
            "shift": isolate_codegen(offset_seconds),
            "order_time_text": isolate_codegen(remainder),
        }
    )

    is_parseable = (regexp_count(text, lit(_ZONED_TIME_PATTERN)) == 1) & (
        matches_fully(col("left"), "[ .,]*") | col("date").isNotNull()
    )
    matches_df = _infer_dates(normalised_df, "order_time_text").withColumn(
        "clock",
        isolate_codegen(when(is_parseable, regexp_extract(text, _TIME_PATTERN, 0))),
    )
    tokens_df = matches_df.withColumn(
        "numbers",
        isolate_codegen(F.slice(_extract_numbers(time_match), 1, 3).cast("array<int>")),
    )
    raw_hour = get("numbers", 0)
    minute, second = (coalesce(get("numbers", index), lit(0)) for index in (1, 2))
    pm_offset = when(time_match.contains("p"), 12).otherwise(0)
    hour = when(~time_match.rlike(_AM_PM_PATTERN), raw_hour).when(
        raw_hour.between(1, 12), raw_hour % 12 + pm_offset
    )
    is_valid_time = (
        (hour < 24)
        & (minute < 60)
        & (second < 60)
        & (offset.isNull() | (minute + second == 0))
    )
    total_seconds = (
        hour * SECONDS_PER_HOUR + minute * 60 + second + coalesce(offset, lit(0))
    )
    times_df = tokens_df.withColumn(
        "inferred_time",
        isolate_codegen(when(is_valid_time, pmod(total_seconds, SECONDS_PER_DAY))),
    )
    return times_df.select(
        *df.columns,
        isolate_codegen(format_time(col("inferred_time"))).alias("inferred_time"),
    )
