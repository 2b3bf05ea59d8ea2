"""Predict whether an order was placed by a returning customer.

Categorical features are target-encoded as smoothed log-odds from the training orders, then combined
with numeric basket features in a logistic regression. This keeps the number of coefficients small
regardless of store count; the encodings stay in a lookup table.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    shiftleft,
    stddev_pop,
    weekday,
    when,
    xxhash64,
)

from tillstar.functions.money import amount_to_cents
from tillstar.insights.holdout import EvaluationResult, in_last_days
from tillstar.model.star import Star
from tillstar.sources.scratch import stored, materialize_partitions

log = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = ("store", "hour", "weekday", "payment", "main_product")
_NUMERIC_FEATURES = ("basket_lines", "basket_units", "basket_value", "discounted")
FEATURES = (*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)

# Encodings are computed out-of-fold so that an order's label never leaks into its own features.
_FOLDS = 5
# Smoothing strength: the number of pseudo-observations at the base rate added to each categorical value.
_PRIOR_ORDERS = 20
# Number of probability bins for ROC AUC. Predictions in the same bin are treated as ties.
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class RetentionModel(EvaluationResult):
    """Evaluation result with feature ``importance``: absolute log-odds change per standard deviation, largest first."""

    importance: dict[str, float]


def predict_returning(star: Star, holdout_days: int = 90) -> RetentionModel:
    """Train on earlier orders and predict the probability that each holdout order is from a returning customer."""
    orders = stored(_build_order_features(star, holdout_days))
    base_rate = orders.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        probability = lit(0.5 if base_rate is None else base_rate)
        importance = {}
    else:
        orders = _with_log_odds(orders, base_rate)
        probability, importance = _fit(orders.where(col("label").isNotNull()))
    predictions = orders.where(col("label").isNull()).select(
        "order_id", "is_returning", probability.alias("probability")
    )
    model = RetentionModel(predictions, _compute_metrics(predictions), importance)
    log.info(
        "Retention model on held-out data: %s; inputs by importance: %s",
        model.scores,
        importance,
    )
    return model


def _build_order_features(star: Star, holdout_days: int) -> DataFrame:
    """Build one feature row per order. ``label`` and ``fold`` are null for holdout orders."""
    lines = star.lines()
    revenue = col("revenue").cast("double")
    price_in_cents = amount_to_cents(col("unit_price"))
    # Pack the price into the high bits so max() selects the most expensive product, with its hash as the tiebreaker.
    price_product_key = shiftleft(price_in_cents, 32) + pmod(
        xxhash64("product_id"), 2**32
    )

    def log_transform(total: Column) -> Column:
        return log1p(greatest(total, lit(0)))

    orders = lines.groupBy("order_id").agg(
        bool_or(col("customer_type") == "Returning").alias("is_returning"),
        F.min("order_date").alias("order_date"),
        F.min(xxhash64("store_id")).alias("store"),
        F.min("order_hour").alias("hour"),
        weekday(F.min("order_date")).cast("bigint").alias("weekday"),
        F.min(xxhash64("payment_method")).alias("payment"),
        pmod(F.max(price_product_key), 2**32).alias("main_product"),
        log_transform(count("*")).alias("basket_lines"),
        log_transform(F.sum("quantity")).alias("basket_units"),
        log_transform(F.sum(revenue)).alias("basket_value"),
        bool_or(col("discount") > 0).cast("double").alias("discounted"),
    )
    is_train = ~in_last_days(star, col("order_date"), holdout_days)
    label = col("is_returning").cast("double")
    fold = pmod(xxhash64("order_id"), _FOLDS)
    return orders.withColumns(
        {"label": when(is_train, label), "fold": when(is_train, fold)}
    )


def _with_log_odds(orders: DataFrame, base_rate: float) -> DataFrame:
    def compute_log_odds(label: Column) -> Column:
        smoothed_rate = (coalesce(F.sum(label), lit(0)) + _PRIOR_ORDERS * base_rate) / (
            count(label) + _PRIOR_ORDERS
        )
        return F.log(smoothed_rate / (1 - smoothed_rate) * (1 - base_rate) / base_rate)

    label = col("label")
    out_of_fold_encodings = [
        compute_log_odds(when(col("fold") != fold, label)) for fold in range(_FOLDS)
    ]
    encodings = (
        orders.where(label.isNotNull())
        .unpivot(["label", "fold"], list(_CATEGORICAL_FEATURES), "input", "value")
        .groupBy("input", "value")
        .agg(array(*out_of_fold_encodings, compute_log_odds(label)).alias("odds"))
    )
    encoded_value = coalesce(
        col("odds")[coalesce("fold", lit(_FOLDS)).cast("int")], lit(0.0)
    )
    for feature, lookup in materialize_partitions(
        encodings, "input", _CATEGORICAL_FEATURES
    ).items():
        orders = (
            orders.join(lookup.toDF(feature, "odds"), feature, "left")
            .withColumn(feature, encoded_value)
            .drop("odds")
        )
    return orders


def _fit(train_orders: DataFrame) -> tuple[Column, dict[str, float]]:
    examples = train_orders.select(
        "label", array_to_vector(array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
    weights = dict(zip(FEATURES, map(float, model.coefficients.toArray())))
    stddevs = train_orders.agg(
        *[stddev_pop(name).alias(name) for name in FEATURES]
    ).first()
    importance = {name: abs(weight) * stddevs[name] for name, weight in weights.items()}
    log_odds = sum(
        (col(name) * weight for name, weight in weights.items()), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds)), dict(
        sorted(importance.items(), key=lambda item: -item[1])
    )


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute holdout metrics from a histogram of predicted probabilities."""
    bins = predictions.groupBy(
        floor(col("probability") * _SCORE_BINS).alias("step")
    ).agg(
        count_if("is_returning").alias("returning"),
        count_if(~col("is_returning")).alias("others"),
        F.sum("probability").alias("expected"),
    )
    histogram = bins.toPandas().astype(float).sort_values("step")
    positives, negatives, probability_sum = map(
        float, histogram[["returning", "others", "expected"]].sum()
    )
    concordant_pairs = float(
        histogram.returning @ (histogram.others.cumsum() - histogram.others / 2)
    )
    metric_ratios = {
        "roc_area": (concordant_pairs, positives * negatives),
        "mean_probability": (probability_sum, positives + negatives),
        "returning_share": (positives, positives + negatives),
    }
    return {
        name: numerator / denominator if denominator else None
        for name, (numerator, denominator) in metric_ratios.items()
    }
