"""Order traffic by day and time of day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    desc,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tillstar.functions.calendar import (
    DAY_NAMES,
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    TIME_BANDS,
    TimeBands,
    time_band,
)
from tillstar.functions.money import coalesce_zero, sum_totals
from tillstar.functions.ratios import safe_divide
from tillstar.model.star import Star
from tillstar.model.summary import summarize, summarize_levels
from tillstar.operators.ranking import with_shares
from tillstar.operators.staging import with_pushdown_barrier, build_spine, union_all


def build_day_hour_grid(star: Star) -> DataFrame:
    """Return orders, revenue, order share and rank for each of the week's 168 hours."""
    sales_df = summarize(star, ["orders", "revenue"], ["weekday", "order_hour"])
    spine_df = build_spine(
        sales_df.sparkSession, weekday=DAY_NAMES, order_hour=range(HOURS_PER_DAY)
    )
    grid_df = spine_df.join(sales_df, spine_df.columns, "left").select(
        col("weekday").alias("day_name"),
        col("order_hour").cast("bigint"),
        coalesce("orders", lit(0)).alias("orders"),
        coalesce_zero("revenue").alias("revenue"),
    )
    share = safe_divide("orders", F.sum("orders").over(Window.partitionBy()))
    rank = F.rank().over(Window.orderBy(desc("orders"))).cast("bigint")
    return grid_df.withColumns({"order_share": share, "busy_rank": rank})


def find_peak_windows(star: Star, window_hours: int = 3) -> DataFrame:
    """Find the consecutive hours with the most orders, per store and chain-wide (null ``store_id``).

    All tied windows are returned, and none wraps past midnight.
    """
    hourly_df = summarize_levels(
        star, ["orders"], {"store": ["store_id", "order_hour"], "chain": ["order_hour"]}
    )
    hour = col("order_hour")
    orders = col("orders")

    def sum_orders_between(first_hour: int, last_hour: int) -> Column:
        return F.sum(when(hour.between(first_hour, last_hour), orders).otherwise(0))

    window_totals = [
        sum_orders_between(h, h + window_hours - 1)
        for h in range(HOURS_PER_DAY - window_hours + 1)
    ]
    # Add a row with a null store_id so chain-wide windows are returned even when the input is empty.
    hourly_df = union_all([hourly_df, build_spine(hourly_df.sparkSession, orders=[0])])
    stores_df = hourly_df.groupBy("store_id").agg(
        array(*window_totals).alias("windows"),
        sum_orders_between(0, HOURS_PER_DAY - 1).alias("all_day"),
    )
    start_hour = col("start").cast("bigint")
    return (
        stores_df.select(
            "*",
            array_max("windows").alias("peak"),
            posexplode("windows").alias("start", "orders"),
        )
        .filter(orders == col("peak"))
        .select(
            "store_id",
            start_hour.alias("start_hour"),
            (start_hour + window_hours).alias("end_hour"),
            orders,
            safe_divide(orders, "all_day").alias("order_share"),
        )
    )


def summarize_sales_by_time_band(
    star: Star, bands: TimeBands = TIME_BANDS, otherwise: str = "night"
) -> DataFrame:
    """Aggregate category sales by time band for weekdays and weekends."""
    banded_star = star.with_attributes(
        time_band=time_band(col("order_hour"), bands, otherwise)
    )
    sales_df = summarize(
        banded_star, ["orders", "revenue"], ["is_weekend", "time_band", "category"]
    )
    return with_shares(
        sales_df, {"band_share": "revenue"}, by=["is_weekend", "time_band"]
    )


def compare_city_weekend_sales(star: Star) -> DataFrame:
    """Return weekday and weekend line counts, revenue and selling days for every city in the location dimension."""
    keys = ["city", "is_weekend"]
    daily_df = summarize(star, ["lines", "revenue"], [*keys, "order_date"])
    sales_df = daily_df.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        sum_totals("revenue").alias("revenue"),
        count("*").alias("selling_days"),
    )
    spine_df = star.locations.withColumn("is_weekend", explode(lit([False, True])))
    filled_df = spine_df.join(sales_df, keys, "left").fillna(
        0, ["lines", "selling_days"]
    )
    return filled_df.withColumn("revenue", coalesce_zero("revenue"))


def detect_daily_order_anomalies(
    star: Star, weeks: int = 8, threshold: float = 4.0
) -> DataFrame:
    """Find outliers in each store's daily orders relative to the same-weekday median over the previous ``weeks``.

    The standard deviation of a count is roughly its square root, so an outlier deviates by more than
    ``threshold * sqrt(median + 1)``. Missing days between a store's first and last sale count as 0.
    """
    day = col("order_date")
    orders = col("orders")
    expected = col("expected")
    daily_df = _fill_missing_days(
        summarize(star, ["orders"], ["store_id", "order_date"])
    )
    weekly_lags = [
        lag(orders, DAYS_PER_WEEK * offset).over(_store_date_window())
        for offset in range(1, weeks + 1)
    ]
    history = col("history")
    return (
        with_pushdown_barrier(
            daily_df.withColumn("history", sort_array(array(*weekly_lags)))
        )
        .filter(history[0].isNotNull())
        .select(
            "store_id",
            day,
            orders,
            ((history[(weeks - 1) // 2] + history[weeks // 2]) / 2).alias("expected"),
        )
        .filter(F.pow(orders - expected, 2) > threshold**2 * (expected + 1))
        .withColumn("direction", when(orders > expected, "high").otherwise("low"))
    )


def _store_date_window() -> WindowSpec:
    """Return a per-store window ordered by date. Partition size is bounded by the date range, not sales volume."""
    return Window.partitionBy("store_id").orderBy("order_date")


def _fill_missing_days(daily_df: DataFrame) -> DataFrame:
    day, offset = col("order_date"), col("later")
    gap_days = coalesce(
        date_diff(lead(day).over(_store_date_window()), day) - 1, lit(0)
    )
    return (
        daily_df.withColumn("quiet_days", gap_days)
        .withColumn("later", explode(sequence(lit(0), "quiet_days")))
        .withColumns(
            {
                "order_date": date_add(day, offset),
                "orders": when(offset == 0, col("orders")).otherwise(0),
            }
        )
        .select(*daily_df.columns)
    )
