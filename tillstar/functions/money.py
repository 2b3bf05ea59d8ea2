"""Rounding and exact aggregation of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, when

from tillstar.schema import MONEY, MONEY_TOTAL

_CENT = Decimal("0.01")
_CENTS_PER_HIGH_PART = 10**9


def round_to_cents(number: Column) -> Column:
    """Round a double to integer cents, returning null if it would overflow ``MONEY``.

    Rounding is half-to-even in binary floating point, so 1.015, which is stored just below the
    midpoint, gives 101. ``round`` and ``bround`` use the decimal representation and give 102.
    """
    cents = rint(number * 100)
    return when(F.abs(cents) < 10.0**MONEY.precision, cents.cast("bigint"))


def cents_to_amount(cents: Column) -> Column:
    """Convert integer cents to a line amount with two decimal places."""
    return (cents.cast("decimal(18,0)") * lit(_CENT)).cast(MONEY)


def amount_to_cents(amount: Column) -> Column:
    """Convert a line amount with two decimal places to integer cents."""
    return (amount * 100).cast("bigint")


def money_to_parts(amount: Column) -> tuple[Column, Column]:
    """Convert a line amount to cents and split it into high and low bigint parts.

    Spark sums bigints about twice as fast as high-precision decimals. A single bigint of cents could
    overflow after ten maximum-value amounts; two parts can accumulate over nine billion of them.
    """
    cents = amount_to_cents(amount)
    return (
        call_function("div", cents, lit(_CENTS_PER_HIGH_PART)),
        cents % _CENTS_PER_HIGH_PART,
    )


def money_from_parts(high: Column, low: Column) -> Column:
    """Combine the summed high and low parts from :func:`money_to_parts` into a monetary total."""
    cents = high.cast("decimal(19,0)") * _CENTS_PER_HIGH_PART + low
    return (cents * lit(_CENT)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Return an aggregate that sums line amounts exactly, or null for empty input."""
    high, low = money_to_parts(col(amount) if isinstance(amount, str) else amount)
    return money_from_parts(F.sum(high), F.sum(low))


def sum_totals(total: Column | str) -> Column:
    """Return an aggregate that sums pre-aggregated totals without widening their decimal type."""
    return F.sum(total).cast(MONEY_TOTAL)


def coalesce_zero(total: Column | str) -> Column:
    """Replace a null monetary total, such as a sum over no rows, with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)
