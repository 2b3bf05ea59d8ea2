"""Report measures: base measures aggregated from order lines, and ratios derived from them.

There is no customer key, so customers are counted as distinct orders. Shares and margins are
fractions. For empty input, sums are null, counts are 0 and ratios return their fallback.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillstar.errors import UnknownNameError
from tillstar.functions.bit_sets import count_members
from tillstar.functions.money import money_from_parts, money_to_parts
from tillstar.functions.ratios import ratio, safe_divide

# Temporary column for distinct order counts: the bit for each line's order within its bitmap block.
ORDER_BIT = "_order_bit"


@dataclass(frozen=True)
class LineCount:
    """Count of lines matching a SQL predicate."""

    where: str = "true"
    parts: ClassVar = ("count",)

    def per_line(self) -> Sequence[Column]:
        return [when(expr(self.where), 1).otherwise(0)]

    def total(self, partial_count: str) -> Column:
        return coalesce(F.sum(partial_count), lit(0))


@dataclass(frozen=True)
class OrderCount:
    """Count of distinct orders with at least one line matching a SQL predicate."""

    where: str = "true"
    parts: ClassVar = ("bits",)

    def per_line(self) -> Sequence[Column]:
        return [when(expr(self.where), col(ORDER_BIT))]

    def total(self, bitmap: str) -> Column:
        return count_members(bitmap)


@dataclass(frozen=True)
class WholeSum:
    """Sum of an integer column."""

    column: str
    parts: ClassVar = ("sum",)

    def per_line(self) -> Sequence[Column]:
        return [col(self.column)]

    def total(self, partial_sum: str) -> Column:
        return F.sum(partial_sum)


@dataclass(frozen=True)
class MoneySum:
    """Sum of a money column over the lines matching a SQL predicate."""

    column: str
    where: str = "true"
    parts: ClassVar = ("high", "low")

    def per_line(self) -> Sequence[Column]:
        return [
            when(expr(self.where), part) for part in money_to_parts(col(self.column))
        ]

    def total(self, high: str, low: str) -> Column:
        return money_from_parts(F.sum(high), F.sum(low))


# ``per_line`` returns a line's contribution to each of the measure's ``parts``; ``total`` combines the partial aggregates.
BaseMeasure = LineCount | OrderCount | WholeSum | MoneySum


@dataclass(frozen=True)
class Ratio:
    """Ratio of two base measures, with a fallback for a zero or null denominator."""

    numerator: str
    denominator: str
    fallback: float | None = 0.0

    def value(self) -> Column:
        if self.fallback is None:
            return ratio(self.numerator, self.denominator)
        return safe_divide(self.numerator, self.denominator, self.fallback)


_NEW = "customer_type = 'New'"
_RETURNING = "customer_type = 'Returning'"

BASE_MEASURES: Mapping[str, BaseMeasure] = {
    "revenue": MoneySum("revenue"),
    "profit": MoneySum("profit"),
    "cost": MoneySum("cost"),
    "units": WholeSum("quantity"),
    "lines": LineCount(),
    "discounted_lines": LineCount("discount > 0"),
    "loss_lines": LineCount("profit < 0"),
    "orders": OrderCount(),
    "customers": OrderCount(),
    "retained": OrderCount(_RETURNING),
    "acquired": OrderCount(_NEW),
    "new_revenue": MoneySum("revenue", _NEW),
    "returning_revenue": MoneySum("revenue", _RETURNING),
}

# These measures apply their own customer type filter, overriding any slicer or grouping on that attribute.
SEGMENT_ATTRIBUTE = "customer_type"
SEGMENT_MEASURES = ("new_revenue", "returning_revenue")

# The store name with the highest revenue (the first, if tied), and the combined revenue of all tied names.
TOP_STORE_MEASURES = ("top_store", "top_store_sales")

RATIOS: Mapping[str, Ratio] = {
    "aov": Ratio("revenue", "orders"),
    "average_price": Ratio("revenue", "units"),
    "average_spend": Ratio("revenue", "lines", fallback=None),
    "purchase_frequency": Ratio("lines", "orders", fallback=1.0),
    "margin": Ratio("profit", "revenue"),
    "retention": Ratio("retained", "orders"),
    "new_share": Ratio("new_revenue", "revenue"),
    "returning_share": Ratio("returning_revenue", "revenue"),
    "discounted_share": Ratio("discounted_lines", "lines"),
}

# ``stores`` is the number of distinct store ids.
MEASURES = (*BASE_MEASURES, "stores", *TOP_STORE_MEASURES, *RATIOS)


def counts_orders(tally: str) -> bool:
    """Return whether a base measure counts distinct orders, which makes it non-additive across groups."""
    return isinstance(BASE_MEASURES[tally], OrderCount)


def required_base_measures(measures: Sequence[str]) -> list[str]:
    """Return the base measures needed to evaluate ``measures``."""
    if unknown := [name for name in measures if name not in MEASURES]:
        raise UnknownNameError(
            f"Unknown measures {unknown}; choose from {', '.join(MEASURES)}"
        )
    ratios = [RATIOS[name] for name in measures if name in RATIOS]
    required = {
        *measures,
        *(r.numerator for r in ratios),
        *(r.denominator for r in ratios),
    }
    return [name for name in BASE_MEASURES if name in required]


def with_ratios(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the ratios listed in ``measures`` to a DataFrame that contains their base measures."""
    return totals.withColumns(
        {name: RATIOS[name].value() for name in measures if name in RATIOS}
    )
