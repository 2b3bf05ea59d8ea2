"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillstar.sources.scratch import stored
from tillstar.workers import register_module_by_value

register_module_by_value(__name__)


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between the bigints ``a`` and ``b``.

    Each iteration relabels every node with the id of whichever neighbour, itself included, has the
    lowest reseeded hash. That removes a constant fraction of the nodes on average, so even a long
    chain needs only logarithmically many iterations, each smaller than the last. Once at most
    ``max_local_edges`` remain, a single task runs union-find on them, avoiding nearly empty iterations.
    """
    label_mappings = []
    edges = stored(edges.select("a", "b"))
    while edges.count() > max_local_edges:
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        hash_a, hash_b = (
            xxhash64(endpoint, lit(len(label_mappings))) for endpoint in ("a", "b")
        )
        min_hash_endpoint = when(hash_a <= hash_b, col("a")).otherwise(col("b"))
        representative = min_by(min_hash_endpoint, least(hash_a, hash_b))
        label_mapping = stored(
            endpoints.groupBy("node").agg(representative.alias("component"))
        )
        label_mappings.append(label_mapping)
        edges = stored(
            edges.join(label_mapping.toDF("a", "new_a"), "a")
            .join(label_mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    components = stored(
        edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    )
    for label_mapping in reversed(label_mappings):
        components = label_mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
