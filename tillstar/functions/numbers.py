"""Parse and validate numeric values from raw cells."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, rint, when

from tillstar.functions.text import last_byte


def finite(number: Column) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    # Modulo infinity yields NaN for non-finite values and preserves the rest. A conditional would evaluate the input twice.
    return nanvl(number % math.inf, lit(None).cast("double"))


def to_number(text: Column) -> Column:
    """Parse trimmed decimal or scientific notation as a finite double, returning null for any other input."""
    # Spark's cast also accepts "NaN", "-inf", "3d" and hexadecimal. These checks reject them much faster than a regex.
    has_valid_ends = text.between("+", ":") & last_byte(text).between(b".", b"9")
    is_hexadecimal = text.contains("x") | text.contains("X")
    return when(has_valid_ends & ~is_hexadecimal, finite(text.try_cast("double")))


def whole_number(
    number: Column, minimum: int | None = None, maximum: int | None = None
) -> Column:
    """Cast a double to bigint, returning null if it has a fractional part or is outside the inclusive bounds."""
    is_valid = (number == rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63)
    if minimum is not None:
        is_valid &= number >= minimum
    if maximum is not None:
        is_valid &= number <= maximum
    return when(is_valid, number.cast("bigint"))
