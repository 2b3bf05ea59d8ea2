"""Trimming and formatting of text values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    substring,
    when,
)

# Every Unicode whitespace character, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_text(value: Column) -> Column:
    """Cast to string and trim whitespace, returning null if blank. Case and inner whitespace are preserved."""
    text = value.cast("string")
    # Fast path: most cells start and end with visible ASCII, and checking that is ten times cheaper than trimming.
    is_trimmed = text.between("!", "~") & last_byte(text).between(b"!", b"~")
    return when(is_trimmed, text).otherwise(
        nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    )


def last_byte(text: Column) -> Column:
    """Return the last UTF-8 byte of the text without scanning its characters."""
    return substring(text.cast("binary"), -1, 1)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def format_key(prefix: str, number: Column, min_width: int) -> Column:
    """Format a zero-padded surrogate key such as ``STR_007``. Numbers longer than ``min_width`` are not truncated."""
    digits = number.cast("string")
    return concat(
        lit(prefix), lpad(digits, greatest(length(digits), lit(min_width)), "0")
    )
