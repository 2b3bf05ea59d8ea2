"""Estimate the effect of discounts on units per order line for each product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
    when,
)

from tillstar.model.star import Star


def estimate_discount_effects(star: Star, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of quantity on discount and a weekend flag for each product name.

    The flag is binary, so the slope is the pooled covariance divided by the pooled variance within
    the weekday and weekend groups. This needs one aggregation and no solver. The coefficients are
    null if they are not identifiable or quantity is constant.
    """
    valid_lines = star.lines("product", "is_weekend").filter(
        "product IS NOT NULL AND quantity > 0 AND unit_price > 0"
    )
    x = col("discount").cast("double")
    y = col("quantity")
    line_count = col("lines")
    group_stats = valid_lines.groupBy("product", "is_weekend").agg(
        count("*").alias("lines"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop(x).alias("variance"),
        covar_pop(x, y).alias("covariance"),
        (F.min("discount") < F.max("discount")).alias("discount_varies"),
        F.min(y).alias("fewest"),
        F.max(y).alias("most"),
    )
    can_fit = (
        (count("*") == 2)
        & bool_or("discount_varies")
        & (F.min("fewest") < F.max("most"))
    )
    slope = when(
        can_fit,
        try_divide(
            F.sum(line_count * col("covariance")), F.sum(line_count * col("variance"))
        ),
    )

    def compute_intercept(is_weekend: bool) -> Column:
        mean_x, mean_y = (
            F.max(when(col("is_weekend") == is_weekend, col(name)))
            for name in ("mean_x", "mean_y")
        )
        return mean_y - slope * mean_x

    coefficients = group_stats.groupBy("product").agg(
        F.sum(line_count).alias("lines"),
        compute_intercept(False).alias("intercept"),
        slope.alias("discount_effect"),
        (compute_intercept(True) - compute_intercept(False)).alias("weekend_effect"),
    )
    return coefficients.filter(line_count >= min_lines)
