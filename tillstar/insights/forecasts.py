"""Category demand and store revenue forecasts, each backtested on the latest period.

Individual series are noisy, so both models estimate only the level per series and pool seasonality
across the whole chain. The ``ahead`` column is the period offset from the start of the holdout,
so historical periods are negative.
"""

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    when,
)

from tillstar.functions.calendar import DAYS_PER_WEEK, MONTHS_PER_YEAR, month_label
from tillstar.functions.money import coalesce_zero
from tillstar.functions.ratios import ratio
from tillstar.insights.holdout import EvaluationResult, record_evaluation
from tillstar.model.star import Star
from tillstar.model.summary import summarize
from tillstar.sources.scratch import checkpoint_dataframe

# Use whole weeks so that comparisons align on the same weekday.
_YEAR_DAYS = 52 * DAYS_PER_WEEK
_LEVEL_DAYS = 8 * DAYS_PER_WEEK
# Prior strength: at this many units per year, a category's weekly pattern has the same weight as the chain's.
_PATTERN_PRIOR_UNITS = 1_000
# Exponential decay: the weight of each month of store history relative to the following month.
_MONTHLY_DECAY = 0.85
_GROWTH_MONTHS = 6
# Last year's seasonal factor is clamped between this value and its reciprocal.
_MAX_SEASONAL_FACTOR = 2.0


def forecast_daily_category_demand(
    star: Star, horizon_days: int = 28
) -> EvaluationResult:
    """Forecast daily units per category as recent level * weekly pattern * last year's seasonal factor.

    The seasonal naive baseline repeats the last week before the holdout.
    """
    daily_units = checkpoint_dataframe(
        summarize(star, ["units"], ["category", "order_date"])
    )
    holdout_start = date_sub(
        daily_units.agg(F.max("order_date")).scalar(), horizon_days - 1
    )
    series = daily_units.dropna(subset=["category"]).withColumn(
        "ahead", date_diff("order_date", holdout_start)
    )
    categories = _aggregate_category_history(series).withColumn(
        "chain", _compute_chain_seasonality(series, horizon_days).scalar()
    )

    offset = col("ahead")
    weekday = offset % DAYS_PER_WEEK
    weekly_level = col("level_units") / col("level_days") * DAYS_PER_WEEK
    weekday_share = ratio(
        col("weekday_units")[weekday]
        + _PATTERN_PRIOR_UNITS * col("chain.pattern")[weekday],
        col("year_units") + _PATTERN_PRIOR_UNITS,
    )
    predictions = categories.withColumn(
        "ahead", explode(lit(list(range(horizon_days))))
    ).select(
        "category",
        date_add(holdout_start, offset).alias("order_date"),
        coalesce(col("sold")[offset], lit(0)).alias("actual_units"),
        coalesce(col("sold")[weekday - DAYS_PER_WEEK], lit(0)).alias("baseline_units"),
        greatest(weekly_level * weekday_share * col("chain.swing"), lit(0.0)).alias(
            "forecast_units"
        ),
    )
    return _evaluate_forecast("Category demand forecast", predictions, "units")


def _sum_units(start_offset: int, num_days: int, weekday: int | None = None) -> Column:
    """Build an aggregate that sums units over ``num_days`` days from ``start_offset``, optionally for one weekday."""
    condition = col("ahead").between(start_offset, start_offset + num_days - 1)
    if weekday is not None:
        condition &= pmod("ahead", DAYS_PER_WEEK) == weekday
    return F.sum(when(condition, col("units")).otherwise(0))


def _sum_units_last_year(weekday: int | None = None) -> Column:
    return _sum_units(-_YEAR_DAYS, _YEAR_DAYS, weekday)


def _aggregate_category_history(series: DataFrame) -> DataFrame:
    offset = col("ahead")
    categories = series.groupBy("category").agg(
        least(-F.min(offset), lit(_LEVEL_DAYS)).alias("level_days"),
        _sum_units(-_LEVEL_DAYS, _LEVEL_DAYS).alias("level_units"),
        _sum_units_last_year().alias("year_units"),
        array(*map(_sum_units_last_year, range(DAYS_PER_WEEK))).alias("weekday_units"),
        _collect_by_period("units", since=-DAYS_PER_WEEK).alias("sold"),
    )
    return categories.filter(col("level_days") > 0)


def _compute_chain_seasonality(series: DataFrame, horizon_days: int) -> DataFrame:
    """Compute the chain-wide weekly ``pattern`` and the seasonal factor (``swing``) for the same period last year."""
    pattern = [
        coalesce(
            ratio(_sum_units_last_year(weekday), _sum_units_last_year()),
            lit(1 / DAYS_PER_WEEK),
        )
        for weekday in range(DAYS_PER_WEEK)
    ]
    level_start = -_YEAR_DAYS - _LEVEL_DAYS
    observed_factor = ratio(
        _sum_units(-_YEAR_DAYS, horizon_days) / horizon_days,
        _sum_units(level_start, _LEVEL_DAYS) / _LEVEL_DAYS,
    )
    seasonal_factor = coalesce(
        when(F.min("ahead") <= level_start, observed_factor), lit(1.0)
    )
    clamped_factor = least(
        greatest(seasonal_factor, lit(1 / _MAX_SEASONAL_FACTOR)),
        lit(_MAX_SEASONAL_FACTOR),
    )
    return series.filter(col("ahead") < 0).agg(
        struct(array(*pattern).alias("pattern"), clamped_factor.alias("swing"))
    )


def forecast_monthly_store_revenue(
    star: Star, horizon_months: int = 3
) -> EvaluationResult:
    """Forecast monthly revenue for each active store as its relative size times the average store's forecast.

    A new store needs only one month of history. The naive baseline repeats the last month before the holdout.
    """
    monthly_revenue = checkpoint_dataframe(
        summarize(star, ["revenue"], ["store_id", "month_index"])
    )
    holdout_start = monthly_revenue.agg(F.max("month_index")).scalar() - (
        horizon_months - 1
    )
    offset = col("ahead")
    series = monthly_revenue.withColumn("ahead", col("month_index") - holdout_start)
    avg_revenue = dict(
        series.filter(offset < 0)
        .groupBy(offset)
        .agg(ratio(F.sum("revenue"), count("*")))
        .collect()
    )
    stores = series.groupBy("store_id").agg(
        _relative_store_size(avg_revenue).alias("size"),
        _collect_by_period("revenue", since=-1).alias("earned"),
    )

    baseline = col("earned")[-1]
    avg_store_forecast = lit(
        [_forecast_average_store(avg_revenue, month) for month in range(horizon_months)]
    )
    predictions = (
        stores.filter(baseline.isNotNull())
        .select("*", posexplode(avg_store_forecast).alias("ahead", "outlook"))
        .select(
            "store_id",
            month_label(holdout_start + offset).alias("sales_month"),
            coalesce_zero(col("earned")[offset]).alias("actual_revenue"),
            baseline.alias("baseline_revenue"),
            coalesce(col("size") * col("outlook"), baseline.cast("double")).alias(
                "forecast_revenue"
            ),
        )
    )
    return _evaluate_forecast("Store revenue forecast", predictions, "revenue")


def _relative_store_size(avg_revenue: dict[int, float]) -> Column:
    """Build an aggregate for the recency-weighted ratio of store revenue to average store revenue in the same months."""
    offset = col("ahead")
    weight = when(offset < 0, F.pow(_MONTHLY_DECAY, -offset))
    weighted_revenue = weight * col("revenue")
    weighted_benchmark = weight * get(
        lit(
            [
                avg_revenue.get(-lag, 0.0)
                for lag in range(1 - min(avg_revenue, default=0))
            ]
        ),
        -offset,
    )
    # A store's first month is usually partial, so use it only when no other month is available.
    size_after_first_month = ratio(
        F.sum(weighted_revenue) - min_by(weighted_revenue, offset),
        F.sum(weighted_benchmark) - min_by(weighted_benchmark, offset),
    )
    return coalesce(
        size_after_first_month,
        ratio(F.sum(weighted_revenue), F.sum(weighted_benchmark)),
    )


def _forecast_average_store(avg_revenue: dict[int, float], offset: int) -> float:
    """Forecast average store revenue for a future month as the recent mean times last year's seasonal factor."""
    recent_months = [
        month for month in range(-_GROWTH_MONTHS, 0) if month in avg_revenue
    ]
    comparable_months = [
        month
        for month in recent_months
        if avg_revenue.get(month - MONTHS_PER_YEAR, 0) > 0
    ]
    if not comparable_months or offset - MONTHS_PER_YEAR not in avg_revenue:
        return (
            fmean(avg_revenue[month] for month in recent_months[-3:])
            if recent_months
            else 0.0
        )
    seasonal_factor = avg_revenue[offset - MONTHS_PER_YEAR] / fmean(
        avg_revenue[month - MONTHS_PER_YEAR] for month in comparable_months
    )
    return fmean(avg_revenue[month] for month in comparable_months) * min(
        max(seasonal_factor, 1 / _MAX_SEASONAL_FACTOR), _MAX_SEASONAL_FACTOR
    )


def _collect_by_period(measure: str, since: int) -> Column:
    """Build an aggregate that collects ``measure`` into a map keyed by ``ahead``, from offset ``since`` onward."""
    return map_from_entries(
        collect_list(when(col("ahead") >= since, struct("ahead", measure)))
    )


def _evaluate_forecast(
    model_name: str, predictions: DataFrame, measure: str
) -> EvaluationResult:
    predictions = checkpoint_dataframe(predictions)
    score_exprs = []
    for method in ("forecast", "baseline"):
        error = (col(f"{method}_{measure}") - col(f"actual_{measure}")).cast("double")
        score_exprs += [
            avg(F.abs(error)).alias(f"{method}_mae"),
            sqrt(avg(error * error)).alias(f"{method}_rmse"),
        ]
    return record_evaluation(
        model_name, predictions, predictions.agg(*score_exprs).first().asDict()
    )
