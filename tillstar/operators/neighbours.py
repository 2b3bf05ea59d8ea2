"""Exact k-nearest-neighbour search without an all-pairs comparison.

Space is split, as in a k-d tree, until no cell holds more than a fixed number of points. A point's
neighbours in its own cell give an upper bound on the distance to its true neighbours, so only cells
within that radius are searched. The splits are DataFrames joined level by level, so neither the
points nor the tree are ever collected on one machine.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    avg,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tillstar.sources.scratch import checkpoint_dataframe
from tillstar.workers import register_module_by_value

register_module_by_value(__name__)

# Split points along a cell's highest-variance axis, as z-scores: the quartiles of a normal distribution.
_QUARTILE_Z_SCORES = (-0.674, 0.0, 0.674)
_PROBE_BATCH_SIZE = 256


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 1024
) -> DataFrame:
    """Return the ``k`` nearest other points for each ``id`` and ``vector``, as ``place``, ``peer`` and ``distance``."""
    if cell_size <= k:
        raise ValueError("cell_size must be greater than k")
    # Among duplicate vectors, only k + 1 are needed as candidate neighbours and one as the probe.
    duplicate_number = row_number().over(Window.partitionBy("vector").orderBy("id"))
    capped_points = points.withColumn("copy", duplicate_number).where(
        col("copy") <= k + 1
    )
    members, splits_by_level = _partition_into_cells(
        capped_points, dimensions, cell_size
    )
    probes = members.where("copy = 1").select(
        "cell", col("id").alias("probe"), "vector", "reach"
    )

    candidates = _search_cells(probes, members, k + 1)
    if splits_by_level:
        bounds = candidates.groupBy("probe").agg(
            when(F.count("*") > k, F.max("distance")).alias("bound")
        )
        bounded_probes = probes.join(bounds, "probe").withColumn(
            "reach", least("reach", "bound")
        )
        candidates = _search_cells(
            _find_candidate_cells(bounded_probes, splits_by_level), members, k + 1
        )

    nearest = (
        candidates.withColumn(
            "nth",
            row_number().over(Window.partitionBy("probe").orderBy("distance", "peer")),
        )
        .where(col("nth") <= k + 1)
        .groupBy("probe")
        .agg(sort_array(collect_list(struct("distance", "peer"))).alias("closest"))
        .join(probes.select("probe", "vector"), "probe")
    )
    nearest_excluding_self = F.slice(
        F.filter("closest", lambda neighbour: neighbour["peer"] != col("id")), 1, k
    )
    return (
        points.join(nearest, "vector")
        .select("id", posexplode(nearest_excluding_self).alias("index", "neighbour"))
        .select(
            "id",
            (col("index") + 1).cast("bigint").alias("place"),
            "neighbour.peer",
            "neighbour.distance",
        )
    )


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell`` and a sufficient search radius (``reach``), and each level's splits."""
    points = checkpoint_dataframe(
        points.withColumns({"cell": lit(""), "reach": lit(float("inf"))})
    )
    splits_by_level = []
    while not (
        splits := checkpoint_dataframe(
            _splits_for_oversized_cells(points, dimensions, cell_size)
        )
    ).isEmpty():
        splits_by_level.append(splits)
        child_columns = {
            "cell": _child_cell_id(_child_index(lit(0.0))),
            "reach": least("reach", "diagonal"),
        }
        points = checkpoint_dataframe(
            points.join(splits, "cell", "left")
            .withColumns(child_columns)
            .select(*points.columns)
        )
    return points, splits_by_level


def _splits_for_oversized_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Return each oversized cell's bounding-box ``diagonal``, highest-variance ``axis`` and split points (``at``)."""
    coordinates = [col("vector")[axis] for axis in range(dimensions)]
    axis_stats = [
        struct(
            stddev_pop(value).alias("spread"),
            lit(axis).alias("axis"),
            avg(value).alias("mean"),
        )
        for axis, value in enumerate(coordinates)
    ]
    diagonal = sqrt(sum(F.pow(F.max(value) - F.min(value), 2) for value in coordinates))
    split_points = [
        col("widest.mean") + col("widest.spread") * z_score
        for z_score in _QUARTILE_Z_SCORES
    ]
    return (
        points.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            array_max(array(*axis_stats)).alias("widest"),
            diagonal.alias("diagonal"),
        )
        .where(col("size") > cell_size)
        .select("cell", "diagonal", "widest.axis", array(*split_points).alias("at"))
    )


def _child_index(offset: Column) -> Column:
    """Count the cell's split points below a point shifted by ``offset``. Return null if the cell is not split."""
    return array_size(
        F.filter(
            "at", lambda split_point: split_point < col("vector")[col("axis")] + offset
        )
    )


def _child_cell_id(child_index: Column) -> Column:
    return concat_ws("", "cell", child_index.cast("string"))


def _find_candidate_cells(
    probes: DataFrame, splits_by_level: list[DataFrame]
) -> DataFrame:
    candidate_cells = checkpoint_dataframe(
        probes.select(lit("").alias("cell"), "probe", "vector", "reach")
    )
    child_indices = sequence(_child_index(-col("reach")), _child_index(col("reach")))
    for splits in splits_by_level:
        candidate_cells = (
            candidate_cells.join(splits, "cell", "left")
            .withColumn("side", explode_outer(child_indices))
            .withColumn("cell", _child_cell_id(col("side")))
            .select(*candidate_cells.columns)
        )
    return candidate_cells


def _search_cells(probes: DataFrame, members: DataFrame, count: int) -> DataFrame:
    id_type = members.schema["id"].dataType.simpleString()
    peers = members.select("cell", "id", "vector").toDF(
        "peer_cell", "peer", "peer_vector"
    )
    cogrouped = (
        probes.select("cell", "probe", "vector")
        .groupBy("cell")
        .cogroup(peers.groupBy("peer_cell"))
    )
    return cogrouped.applyInPandas(
        partial(_closest_in_cell, count),
        f"probe {id_type}, peer {id_type}, distance double",
    )


def _closest_in_cell(
    count: int, probes: pd.DataFrame, members: pd.DataFrame
) -> pd.DataFrame:
    if probes.empty or members.empty:
        return pd.DataFrame()
    probe_vectors = np.stack(probes["vector"])
    peer_vectors = np.stack(members["peer_vector"])
    count = min(count, len(peer_vectors))
    nearest_indices, distances = [], []
    for start in range(0, len(probe_vectors), _PROBE_BATCH_SIZE):
        batch = probe_vectors[start : start + _PROBE_BATCH_SIZE]
        squared_distances = sum(
            np.subtract.outer(probe_coords, peer_coords) ** 2
            for probe_coords, peer_coords in zip(batch.T, peer_vectors.T)
        )
        nearest_indices.append(
            np.argpartition(squared_distances, count - 1, axis=1)[:, :count].copy()
        )
        distances.append(
            np.sqrt(np.take_along_axis(squared_distances, nearest_indices[-1], axis=1))
        )
    return pd.DataFrame(
        {
            "probe": probes["probe"].to_numpy().repeat(count),
            "peer": members["peer"].to_numpy()[np.concatenate(nearest_indices).ravel()],
            "distance": np.concatenate(distances).ravel(),
        }
    )
