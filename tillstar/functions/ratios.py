"""Division helpers that handle zero and null denominators."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def safe_divide(
    numerator: Column | str, denominator: Column | str, fallback: float = 0.0
) -> Column:
    """Return the quotient as a double, or ``fallback`` if the denominator is zero or null.

    A null numerator with a valid denominator returns null.
    """
    divisor = _as_double(denominator)
    return when(divisor != 0, _as_double(numerator) / divisor).otherwise(
        float(fallback)
    )
