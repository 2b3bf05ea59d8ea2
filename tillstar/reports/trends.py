"""Trend reports: month over month, year over year and rolling windows.

Windows run over one row per dimension member and month or day, so their size is bounded by the
date range regardless of data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillstar.functions.bit_sets import block_and_bit
from tillstar.functions.calendar import MONTHS_PER_YEAR, month_index, month_label
from tillstar.functions.money import money_from_parts, money_to_parts, coalesce_zero
from tillstar.functions.ratios import ratio, safe_divide
from tillstar.model.star import Star
from tillstar.model.summary import summarize, summarize_levels
from tillstar.model.tallying import LEVEL
from tillstar.operators.staging import union_all
from tillstar.sources.scratch import checkpoint_dataframe, stored


def _with_month_index(star: Star) -> Star:
    return star.with_attributes(month=month_index("order_date"))


def _get_month_bounds(monthly: DataFrame) -> tuple[Column, Column]:
    return monthly.agg(F.min("month")).scalar(), monthly.agg(F.max("month")).scalar()


def _with_prior_period_revenue(
    monthly: DataFrame, keys: Sequence[str], months: int
) -> DataFrame:
    """Append a copy of each row shifted forward by ``months``, with its revenue in the ``earlier`` column."""
    shifted = monthly.select(
        *keys, (col("month") + months).alias("month"), col("revenue").alias("earlier")
    )
    return union_all([monthly, shifted]).filter(
        col("month") <= _get_month_bounds(monthly)[1]
    )


def compute_monthly_contributions(
    star: Star, attributes: Sequence[str] = ("store", "category")
) -> DataFrame:
    """Compute each member's monthly revenue share and change, including the month after its sales stop."""
    levels = {attribute: ["month", attribute] for attribute in attributes}
    monthly = checkpoint_dataframe(
        summarize_levels(_with_month_index(star), ["revenue", "profit"], levels).select(
            col(LEVEL).alias("driver"),
            coalesce(*attributes).alias("member"),
            "month",
            "revenue",
            "profit",
        )
    )
    totals = monthly.groupBy("driver", "month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    first_month, _ = _get_month_bounds(monthly)
    return (
        _with_prior_period_revenue(monthly, ["driver", "member"], months=1)
        .groupBy("driver", "member", "month")
        .agg(
            *[
                coalesce_zero(F.sum(measure)).alias(measure)
                for measure in ("revenue", "profit", "earlier")
            ]
        )
        .join(totals, ["driver", "month"], "left")
        .select(
            "driver",
            "member",
            month_label(col("month")).alias("sales_month"),
            "revenue",
            "profit",
            safe_divide("revenue", "month_revenue").alias("month_share"),
            when(
                col("month") > first_month,
                coalesce_zero(col("revenue") - col("earlier")),
            ).alias("revenue_change"),
        )
    )


def compute_time_intelligence(star: Star, attribute: str = "city") -> DataFrame:
    """Compute each member's revenue for every month, with prior-month, prior-year and year-to-date values."""
    monthly = checkpoint_dataframe(
        summarize(_with_month_index(star), ["revenue"], [attribute, "month"])
    )
    month_spine = (
        monthly.select(attribute)
        .distinct()
        .withColumn("month", sequence(*_get_month_bounds(monthly)))
        .withColumn("month", explode("month"))
    )
    member_window = Window.partitionBy(attribute).orderBy("month")
    ytd_window = Window.partitionBy(
        attribute, floor(col("month") / MONTHS_PER_YEAR)
    ).orderBy("month")
    return (
        union_all([monthly, month_spine])
        .groupBy(attribute, "month")
        .agg(coalesce_zero(F.sum("revenue")).alias("revenue"))
        .select(
            attribute,
            month_label(col("month")).alias("sales_month"),
            "revenue",
            lag("revenue").over(member_window).alias("previous_month"),
            lag("revenue", MONTHS_PER_YEAR).over(member_window).alias("previous_year"),
            coalesce_zero(F.sum("revenue").over(ytd_window)).alias("year_to_date"),
        )
        .withColumn("month_ratio", ratio("revenue", "previous_month"))
        .withColumn("year_ratio", ratio("revenue", "previous_year"))
    )


def compute_comparable_store_growth(star: Star) -> DataFrame:
    """Compute year-over-year growth by region and month, split into comparable, gained and lost stores."""
    keys = ["region", "store_id"]
    monthly = checkpoint_dataframe(
        summarize(_with_month_index(star), ["revenue"], [*keys, "month"])
    )
    first_month, _ = _get_month_bounds(monthly)
    stores = (
        _with_prior_period_revenue(monthly, keys, MONTHS_PER_YEAR)
        .filter(col("month") >= first_month + MONTHS_PER_YEAR)
        .groupBy(*keys, "month")
        .agg(F.max("revenue").alias("later"), F.max("earlier").alias("earlier"))
    )
    current_revenue = col("later")
    prior_revenue = col("earlier")
    is_comparable = current_revenue.isNotNull() & prior_revenue.isNotNull()
    return (
        stores.groupBy(month_label(col("month")).alias("sales_month"), "region")
        .agg(
            count_if(is_comparable).alias("comparable_stores"),
            coalesce_zero(F.sum(when(is_comparable, current_revenue))).alias(
                "current_revenue"
            ),
            coalesce_zero(F.sum(when(is_comparable, prior_revenue))).alias(
                "prior_revenue"
            ),
            coalesce_zero(F.sum(when(~is_comparable, current_revenue))).alias(
                "gained_revenue"
            ),
            coalesce_zero(F.sum(when(~is_comparable, prior_revenue))).alias(
                "lost_revenue"
            ),
        )
        .withColumn("growth_ratio", ratio("current_revenue", "prior_revenue"))
    )


def compute_price_and_volume_effects(star: Star) -> DataFrame:
    """Decompose each category's latest annual revenue change into volume, price and assortment effects.

    A continuing product is one that sold units in both years. Valuing its current units at the
    prior year's price separates the volume effect from the price effect.
    """
    yearly = checkpoint_dataframe(
        summarize(star, ["revenue", "units"], ["category", "product_id", "sales_year"])
    )
    year_offset = yearly.agg(F.max("sales_year")).scalar() - col("sales_year")
    products = (
        yearly.withColumn("age", year_offset)
        .filter(col("age") <= 1)
        .groupBy("category", "product_id")
        .agg(
            *[
                F.max(when(col("age") == years_ago, col(measure))).alias(
                    f"{period}_{measure}"
                )
                for years_ago, period in enumerate(("current", "prior"))
                for measure in ("revenue", "units")
            ]
        )
    )
    is_continuing = ((col("current_units") > 0) & (col("prior_units") > 0)).eqNullSafe(
        True
    )
    revenue_at_prior_prices = col("current_units") * ratio(
        "prior_revenue", "prior_units"
    )
    return (
        products.groupBy("category")
        .agg(
            coalesce_zero(F.sum(when(is_continuing, col("prior_revenue")))).alias(
                "prior_revenue"
            ),
            coalesce_zero(F.sum(when(is_continuing, col("current_revenue")))).alias(
                "current_revenue"
            ),
            F.sum(when(is_continuing, revenue_at_prior_prices).otherwise(0.0)).alias(
                "at_prior_prices"
            ),
            coalesce_zero(F.sum(when(~is_continuing, col("prior_revenue")))).alias(
                "other_prior"
            ),
            coalesce_zero(F.sum(when(~is_continuing, col("current_revenue")))).alias(
                "other_current"
            ),
        )
        .withColumn("volume_index", ratio("at_prior_prices", "prior_revenue"))
        .withColumn("price_index", ratio("current_revenue", "at_prior_prices"))
    )


def compute_trailing_store_sales(
    star: Star, short_days: int = 7, long_days: int = 28
) -> DataFrame:
    """Compute short and long rolling revenue per store and sales day, plus long-window orders and margin.

    The distinct order count is the sum of daily counts, minus duplicates from the few ids used on multiple days.
    """
    block, bit = block_and_bit(col("order_id"), star.fact.schema["order_id"].dataType)
    lines = star.lines().withColumns(
        {"day": unix_date("order_date"), "block": block, "bit": bit}
    )
    partial_aggs = {
        f"{measure}_{suffix}": F.sum(part)
        for measure in ("revenue", "profit")
        for suffix, part in zip(("high", "low"), money_to_parts(col(measure)))
    } | {"orders": bit_count(bit_or("bit"))}
    block_totals = lines.groupBy("store_id", "day", "block").agg(
        *[expr.alias(name) for name, expr in partial_aggs.items()]
    )
    daily = (
        union_all([block_totals, _compute_overcount_deltas(lines, long_days)])
        .groupBy("store_id", "day")
        .agg(*[F.sum(name).alias(name) for name in (*partial_aggs, "change")])
    )
    store_window = Window.partitionBy("store_id").orderBy("day")

    def rolling_sum(column: str, window_days: int) -> Column:
        return F.sum(column).over(store_window.rangeBetween(1 - window_days, 0))

    def rolling_money_sum(measure: str, window_days: int) -> Column:
        return money_from_parts(
            rolling_sum(f"{measure}_high", window_days),
            rolling_sum(f"{measure}_low", window_days),
        )

    long_revenue = rolling_money_sum("revenue", long_days)
    return daily.select(
        "store_id",
        date_from_unix_date("day").alias("order_date"),
        money_from_parts(col("revenue_high"), col("revenue_low")).alias("revenue"),
        rolling_money_sum("revenue", short_days).alias(f"revenue_{short_days}d"),
        long_revenue.alias(f"revenue_{long_days}d"),
        (
            rolling_sum("orders", long_days)
            - F.sum(zeroifnull("change")).over(store_window)
        ).alias(f"orders_{long_days}d"),
        safe_divide(rolling_money_sum("profit", long_days), long_revenue).alias(
            f"margin_{long_days}d"
        ),
    ).filter(col("revenue").isNotNull())


def _compute_overcount_deltas(lines: DataFrame, window_days: int) -> DataFrame:
    """Return deltas whose running sum is the overcount from summing daily order counts over ``window_days``.

    An id reused by a store is double-counted from the day of reuse until its previous use leaves the window.
    """
    day = col("day")
    repeated_orders = (
        _filter_multi_day_order_lines(lines)
        .select("store_id", "order_id", day)
        .distinct()
        .withColumn(
            "again",
            lead(day).over(Window.partitionBy("store_id", "order_id").orderBy(day)),
        )
        .filter(col("again") < day + window_days)
    )
    start_delta = struct(col("again").alias("day"), lit(1).alias("change"))
    end_delta = struct((day + window_days).alias("day"), lit(-1).alias("change"))
    return repeated_orders.select("store_id", inline(array(start_delta, end_delta)))


def _filter_multi_day_order_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose order id occurs on more than one day."""
    prior_days_window = (
        Window.partitionBy("block")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reused_id_bitmaps = stored(
        lines.groupBy("block", "day")
        .agg(bit_or("bit").alias("bits"))
        .withColumn(
            "bits", col("bits").bitwiseAND(bit_or("bits").over(prior_days_window))
        )
        .filter(col("bits") != 0)
        .groupBy("block")
        .agg(bit_or("bits").alias("reused"))
    )
    return lines.join(reused_id_bitmaps, "block").filter(
        col("bit").bitwiseAND(col("reused")) != 0
    )
