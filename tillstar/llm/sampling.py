"""Bounded, deterministic sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from tillstar.llm.frames import (
    coalesce_partitions,
    materialize_compacted,
    text_or_empty,
)

MAX_LABELS = 256
MAX_TRAINING_ROWS = 8000

_HASH_RANGE = 2**52


def training_sample(
    examples: DataFrame, max_rows: int, shards: int, balanced: bool
) -> tuple[DataFrame, list]:
    """Return a sample of at most ``max_rows`` distinct examples in ``shards`` shards, and the sorted labels.

    ``examples`` needs ``text`` and ``label`` columns; rows with a null label are dropped. The sample has
    ``text`` as bytes, ``label`` as an index, ``shard`` and a pseudorandom ``draw``. ``draw`` is a hash of
    the example, so the sample is independent of ids, row order and partitioning. If ``balanced``, each
    label gets an equal quota; otherwise the label distribution is preserved.
    """
    labelled_df = examples.filter(col("label").isNotNull())
    label_counts = dict(
        coalesce_partitions(labelled_df.groupBy("label").count())
        .orderBy("label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")
    populations = [
        len(label_counts) * count if balanced else sum(label_counts.values())
        for count in label_counts.values()
    ]

    label_index = (
        array_position(
            lit(list(label_counts)).cast(f"array<{dict(examples.dtypes)['label']}>"),
            col("label"),
        )
        - 1
    )
    hashed_df = labelled_df.select(
        text_or_empty().cast("binary").alias("text"),
        label_index.cast("int").alias("label"),
        pmod(xxhash64(text_or_empty(), "label"), lit(_HASH_RANGE)).alias("draw"),
    )
    fractions = lit([max_rows / population for population in populations]).cast(
        "array<double>"
    )
    sampled_df = coalesce_partitions(
        hashed_df.filter(
            col("draw") < get(fractions, col("label")) * _HASH_RANGE
        ).distinct()
    )
    shards = min(shards, max_rows)
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy("draw"))
    ranked_df = sampled_df.withColumn("shard", col("draw") % shards).withColumn(
        "place", row_number
    )
    return materialize_compacted(
        ranked_df.filter(col("place") <= max_rows // shards).drop("place")
    ), list(label_counts)
