"""Monthly demand index adjusted for store openings and closings.

Monthly store orders follow a Poisson model with two-way fixed effects: a store effect times a monthly
index, fitted to match every store total and month total. The store effects have a closed form given
the indices, so only the indices are solved for, using Newton's method. Each iteration makes one pass
over the stores and collects a months-by-months matrix to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    sort_array,
)

from tillstar.functions.calendar import month_label
from tillstar.model.star import Star
from tillstar.model.summary import summarize
from tillstar.sources.scratch import checkpoint_dataframe
from tillstar.workers import register_module_by_value

register_module_by_value(__name__)

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so after a step this small the indices are accurate to about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-6


def demand_index(star: Star) -> DataFrame:
    """Return the active store count, order count and demand index (normalized to mean 1) for each month.

    Months not linked through shared stores are not comparable, so each connected component is normalized separately.
    """
    store_months = checkpoint_dataframe(
        summarize(star, ["orders"], ["store_id", "month_index"]).toDF(
            "store_id", "month", "orders"
        )
    )
    monthly_totals = checkpoint_dataframe(
        store_months.groupBy("month").agg(
            count("*").alias("stores"), F.sum("orders").alias("orders")
        )
    )
    # Stores with the same active months can be aggregated into one cohort without changing the fit.
    cohorts = checkpoint_dataframe(
        store_months.groupBy("store_id")
        .agg(
            sort_array(collect_list("month")).alias("months"),
            F.sum("orders").alias("orders"),
        )
        .groupBy("months")
        .agg(F.sum("orders").alias("orders"))
    )
    order_counts = dict(sorted(monthly_totals.select("month", "orders").collect()))
    indices = (
        _fit(
            cohorts,
            np.array(list(order_counts)),
            np.array(list(order_counts.values()), dtype=float),
        )
        if order_counts
        else []
    )
    month = col("month")
    index = map_from_arrays(
        lit(list(order_counts)), lit(list(map(float, indices)))
    ).cast("map<int,double>")[month]
    return monthly_totals.select(
        month_label(month).alias("sales_month"),
        "stores",
        "orders",
        index.alias("demand_index"),
    )


def _fit(cohorts: DataFrame, months: np.ndarray, orders: np.ndarray) -> np.ndarray:
    indices = orders / orders.mean()
    for _ in range(_MAX_ITERATIONS):
        overlap = _compute_overlap(cohorts, months, indices)
        fitted = overlap.sum(axis=1)
        components = _find_month_components(overlap > 0)
        # Each component is only identified up to scale, so fix its first month as the reference.
        free_mask = components != np.arange(len(months))
        step = np.zeros(len(months))
        step[free_mask] = np.linalg.solve(
            (np.diag(fitted) - overlap)[np.ix_(free_mask, free_mask)],
            (orders - fitted)[free_mask],
        )
        step_size = np.ptp(step)
        # Damp large steps to guarantee progress from any starting point.
        indices *= np.exp(step * (np.log1p(step_size) / step_size if step_size else 0))
        indices *= (
            np.bincount(components)[components]
            / np.bincount(components, indices)[components]
        )
        if step_size < _CONVERGENCE_TOLERANCE:
            return indices
    raise ArithmeticError(f"The demand index did not settle in {_MAX_ITERATIONS} steps")


def _find_month_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each month with the position of the first month in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _compute_overlap(
    cohorts: DataFrame, months: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """For each pair of months, sum store orders weighted by the product of the store's fitted shares in both months."""
    partial_sums = cohorts.mapInArrow(
        partial(_compute_partial_overlap, months, indices), "entry bigint, value double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    overlap = np.zeros((len(months), len(months)))
    overlap.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    return overlap


def _compute_partial_overlap(
    months: np.ndarray, indices: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    overlap = np.zeros((len(months), len(months)))
    for batch in batches:
        month_positions = np.searchsorted(months, batch["months"].flatten().to_numpy())
        shares = np.zeros((batch.num_rows, len(months)))
        shares[batch["months"].value_parent_indices().to_numpy(), month_positions] = (
            indices[month_positions]
        )
        shares /= shares.sum(axis=1, keepdims=True)
        overlap += (shares.T * batch["orders"].to_numpy()) @ shares
    nonzero_positions = np.flatnonzero(overlap)
    yield pa.record_batch(
        {"entry": nonzero_positions, "value": overlap.flat[nonzero_positions]}
    )
