"""Referential integrity checks for an externally built star schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillstar.errors import IntegrityError
from tillstar.functions.money import sum_totals
from tillstar.model.star import Star
from tillstar.model.tallying import LEVEL, aggregate_measures
from tillstar.operators.staging import union_all
from tillstar.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

_KEYS = {"store": "store_id", "product": "product_id", "date": "order_date"}
_MAX_REPORTED_KEYS = 5


@dataclass(frozen=True)
class IntegrityReport:
    """Integrity check results: the offending keys in ``findings``, and a count per problem type."""

    findings: DataFrame
    unmapped: int = 0
    unused: int = 0
    repeated: int = 0

    @property
    def passed(self) -> bool:
        """True if there are no unmapped or duplicate keys. Unused dimension rows are harmless."""
        return not self.unmapped and not self.repeated

    def require_none(self, *problems: str) -> None:
        """Raise ``IntegrityError`` with a sample of offending keys if any of the given problems was found."""
        if any(getattr(self, problem) for problem in problems):
            violations = self.findings.filter(col("problem").isin(*problems)).orderBy(
                "dimension", "key_value"
            )
            messages = (
                f"{row.dimension} {row.key_value} is {row.problem}"
                for row in violations.take(_MAX_REPORTED_KEYS)
            )
            raise IntegrityError("The star is inconsistent: " + "; ".join(messages))


def aggregate_by_dimension_keys(
    fact: DataFrame, dates_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a fact table's ``lines`` and ``revenue`` per store, product and date, tagged by ``level``.

    The date level is also grouped by the ``dates_by`` columns.
    """
    levels = {name: [key] for name, key in _KEYS.items()}
    levels["date"].extend(dates_by)
    return aggregate_measures(fact, ["lines", "revenue"], levels)


def check_integrity(star: Star, key_totals: DataFrame | None = None) -> IntegrityReport:
    """Find dimension keys that are missing (``unmapped``), duplicated (``repeated``) or unreferenced (``unused``).

    The fact table is scanned once and aggregated by key, with no row-level join. Pass the output of
    :func:`aggregate_by_dimension_keys` as ``key_totals`` to skip the scan.
    """
    key_totals = (
        aggregate_by_dimension_keys(star.fact) if key_totals is None else key_totals
    )
    string_keys = {name: col(key).cast("string") for name, key in _KEYS.items()}
    fact_keys = key_totals.select(
        col(LEVEL).alias("dimension"),
        coalesce(*string_keys.values()).alias("key_value"),
        "lines",
        "revenue",
    )
    dimension_keys = [
        table.select(
            lit(name).alias("dimension"),
            string_keys[name].alias("key_value"),
            lit(1).alias("held"),
        )
        for name, table in zip(_KEYS, (star.stores, star.products, star.dates))
    ]
    dim_row_count = count("held")
    line_count = coalesce(F.sum("lines"), lit(0))
    problem = (
        when(dim_row_count == 0, "unmapped")
        .when(dim_row_count > 1, "repeated")
        .when(line_count == 0, "unused")
    )
    findings = checkpoint_dataframe(
        union_all([fact_keys, *dimension_keys])
        .groupBy("dimension", "key_value")
        .agg(
            problem.alias("problem"),
            line_count.alias("fact_lines"),
            sum_totals("revenue").alias("revenue"),
        )
        .filter(col("problem").isNotNull())
    )
    report = IntegrityReport(
        findings, **dict(findings.groupBy("problem").count().collect())
    )
    log.log(
        logging.INFO if report.passed else logging.WARNING,
        "Star integrity %s: %d unmapped, %d repeated and %d unused keys",
        "passed" if report.passed else "failed",
        report.unmapped,
        report.repeated,
        report.unused,
    )
    return report
