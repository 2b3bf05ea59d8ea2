"""Shared helpers for time-based holdout splits and reporting model evaluation results."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_diff, lit

from tillstar.model.star import Star
from tillstar.operators.staging import build_spine
from tillstar.sources.publication import Publication, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and holdout scores. A score is None if there was no holdout data to compute it from."""

    rows: DataFrame
    scores: dict[str, float | None]

    def publish(self, output_dir: str) -> Version:
        """Publish the ``Predictions`` and ``Scores`` tables as a single version."""
        score_cols = [
            lit(value).cast("double").alias(name) for name, value in self.scores.items()
        ]
        spark = self.rows.sparkSession
        return Publication(spark, output_dir).publish(
            {"Predictions": self.rows, "Scores": build_spine(spark).select(*score_cols)}
        )


def record_evaluation(
    model_name: str, predictions: DataFrame, scores: dict[str, float | None]
) -> EvaluationResult:
    """Log a model's scores and return them with its predictions."""
    log.info("%s on held-out data: %s", model_name, scores)
    return EvaluationResult(predictions, scores)


def in_last_days(star: Star, date: Column, days: int) -> Column:
    """Return whether a date is within the last ``days`` days, ending on the latest order date in the fact table."""
    return date_diff(star.lines().agg(F.max("order_date")).scalar(), date) < days
