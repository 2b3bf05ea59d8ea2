"""Tests for the utilities shared by the corpus operators."""

import re
from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import evaluate_column_function, collect_sorted_rows
from tillstar.llm.batches import WordCache, WordIndex, split_words
from tillstar.llm.expressions import SPANS_TYPE, merged
from tillstar.llm.frames import (
    materialize_compacted,
    key_columns,
    row_count,
    salted_join,
    join_findings,
)
from tillstar.llm.quality_classifier import fit_quality_model


def run_with_max_task_count[Result](
    spark, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run an action and return its result and the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stages) if info
    )


@settings(deadline=None)
@given(st.lists(st.text("aB é\n\t\x1c"), max_size=6))
def test_split_words_respects_text_boundaries(texts):
    batch = pa.array(["skipped", *texts]).cast(pa.binary())[1:]
    words = split_words(batch)
    actual = [
        words.vocabulary.take(words.codes[a:b]).to_pylist()
        for a, b in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [text.encode().lower().split() for text in texts]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=3), unique=True), st.lists(st.binary(max_size=3)))
def test_word_index_finds_only_indexed_words(vocabulary, queries):
    index = WordIndex(pa.array(vocabulary[:2], pa.binary()))
    index.extend(pa.array(vocabulary[2:], pa.binary()))
    expected = [
        vocabulary.index(word) if word in vocabulary else -1
        for word in queries + vocabulary
    ]
    assert (
        index.places(pa.array(queries + vocabulary, pa.binary())).tolist() == expected
    )


def test_full_word_cache_recomputes_uncached_words():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or pa.array(map(len, words), pa.int64()),
        capacity=2,
    )
    results = [
        cache(pa.array(words)).to_pylist()
        for words in ([b"a", b"bb"], [b"ccc", b"a"], [b"bb", b"ccc"])
    ]
    assert results == [[1, 2], [3, 1], [2, 3]] and misses == [
        b"a",
        b"bb",
        b"ccc",
        b"ccc",
    ]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [[], [(5, 6), (0, 9), (2, 3), (9, 11), (12, 13)]]
    assert evaluate_column_function(spark, merged, spans, SPANS_TYPE) == [
        [],
        [(0, 11), (12, 13)],
    ]


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(9000).select(
        "id", when(col("id") < 8000, 0).otherwise(col("id") % 50).alias("key")
    )
    lookup_df = spark.range(80).select(
        (col("id") % 40).alias("key"), col("id").alias("value")
    )
    joined = salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        skewed_df.groupBy("key").agg(row_count()),
        ["id"],
        "left",
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_materialize_compacted_scales_task_count_with_shuffle_partitions(
    spark, configure
):
    cores = spark.sparkContext.defaultParallelism
    counts = spark.range(1000).groupBy(col("id") % 100).count()
    for partitions, expected in ((2 * cores, cores), (24 * cores, 3 * cores)):
        configure(
            {
                "spark.sql.shuffle.partitions": partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )
        compacted, max_tasks = run_with_max_task_count(
            spark, lambda: materialize_compacted(counts)
        )
        assert sorted(collect_sorted_rows(compacted)) == [
            (key, 10) for key in range(100)
        ]
        assert max_tasks == expected


def test_fitting_bounded_sample_avoids_one_task_per_shuffle_partition(spark, configure):
    examples = spark.createDataFrame(
        [(f"word {n}", n % 2) for n in range(20)], "text string, label int"
    )
    expected = fit_quality_model(examples, passes=1)
    partitions = 8 * spark.sparkContext.defaultParallelism
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    model, max_tasks = run_with_max_task_count(
        spark, lambda: fit_quality_model(examples, passes=1)
    )
    assert max_tasks <= partitions // 8
    assert model.embeddings.any() and np.array_equal(
        model.embeddings, expected.embeddings
    )


def test_helper_column_names_avoid_collisions_and_are_deterministic(spark):
    conflicting_columns = [
        "_id",
        "_ID_",
        "_digest",
        "_found",
        "_tag",
        "_Salt",
        "_n_salts",
    ]
    docs = spark.createDataFrame(
        [(1, "a", *conflicting_columns)], ["doc_id", "text", *conflicting_columns]
    )
    findings = docs.select(key_columns()[1]).groupBy("digest").agg(row_count())
    runs = [
        join_findings(docs, findings, lambda finding: {"copies": finding["n_rows"]})
        for _ in range(2)
    ]
    assert runs[0].collect() == [(1, "a", *conflicting_columns, 1)]
    first_plan, second_plan = (
        re.sub(r"#\d+", "", run._jdf.queryExecution().analyzed().toString())
        for run in runs
    )
    assert first_plan == second_plan
