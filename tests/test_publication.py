"""Test versioned table publishing and scratch storage for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_sorted_rows
from tillstar.concurrency import run_concurrently
from tillstar.errors import PublicationError
from tillstar.sources import publication as publication_module
from tillstar.sources.publication import Publication
from tillstar.sources.scratch import scratch_scope, get_shared_folder, stored


@pytest.fixture
def publication(spark, output):
    return Publication(spark, output)


def pairs(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def test_initial_version_has_no_tables(publication):
    assert publication.latest().number == 0
    with pytest.raises(PublicationError, match="No table A"):
        publication.latest().read("A")


def test_snapshot_is_isolated_from_later_publishes(spark, publication):
    publication.publish({"A": pairs(spark, ("a", 1)), "B": pairs(spark, ("b", 1))})
    first = publication.latest()
    publication.publish({"A": pairs(spark, ("a", 2), ("a", 3))})
    second = publication.latest()
    assert collect_sorted_rows(first.read("A")) == [("a", 1)]
    assert (second.number, second.rows_written) == (2, {"A": 2})
    assert (
        collect_sorted_rows(second.read("A")),
        collect_sorted_rows(second.read("B")),
    ) == ([("a", 2), ("a", 3)], [("b", 1)])


def test_failed_write_leaves_tables_unchanged_and_needs_no_cleanup(spark, publication):
    publication.publish({"A": pairs(spark, ("a", 1))})
    with pytest.raises(Exception, match="disk full"):
        publication.publish(
            {
                "A": pairs(spark, ("a", 2)),
                "B": spark.sql("SELECT int(raise_error('disk full')) AS b"),
            }
        )
    assert collect_sorted_rows(publication.latest().read("A")) == [("a", 1)]
    publication.publish({"A": pairs(spark, ("a", 3))})
    assert collect_sorted_rows(publication.latest().read("A")) == [("a", 3)]


def test_concurrent_write_conflict_rejects_later_commit(spark, publication):
    with pytest.raises(
        PublicationError, match="Another run"
    ), publication.update() as stale_draft:
        stale_draft.replace("A", pairs(spark, ("slower", 1)))
        publication.publish({"A": pairs(spark, ("faster", 1))})
    assert collect_sorted_rows(publication.latest().read("A")) == [("faster", 1)]


def test_replace_partitions_overwrites_only_specified_partitions(spark, publication):
    with publication.update() as first:
        first.replace_partitions(
            "A", pairs(spark, ("kept", 1), ("changed", 1), ("emptied", 1)), col("key")
        )
    with publication.update() as second:
        second.replace_partitions(
            "A", pairs(spark, ("changed", 2), ("new", 2)), col("key"), ["emptied"]
        )
    assert collect_sorted_rows(publication.latest().read("A")) == [
        ("changed", 2),
        ("kept", 1),
        ("new", 2),
    ]
    assert second.folders("A", ["kept"]) == first.folders("A", ["kept"])


def test_compaction_preserves_appends_and_upserts(spark, publication, monkeypatch):
    monkeypatch.setattr(publication_module, "FOLDERS_PER_MERGE", 2)
    changes = [
        ("a", 1),
        (None, 2),
        ("b", 3),
        (None, 4),
        ("a", None),
        ("c", 6),
        ("b", 7),
    ]
    for change in changes:
        with publication.update() as draft:
            draft.append("Log", pairs(spark, change))
            draft.upsert(
                "Current",
                pairs(spark, change),
                ["key"],
                delete_if=col("value").isNull(),
            )
    latest = publication.latest()
    assert collect_sorted_rows(latest.read("Log")) == collect_sorted_rows(
        pairs(spark, *changes)
    )
    assert dict(latest.read("Current").collect()) == {None: 4, "b": 7, "c": 6}
    assert len(latest.folders("Log")) == len(latest.folders("Current")) == 3


def test_update_rejects_mismatched_write_mode_or_schema(spark, publication):
    with publication.update() as draft:
        draft.append("Log", pairs(spark, ("a", 1)))
        draft.replace_partitions("Parts", pairs(spark, ("a", 1)), col("key"))
    with publication.update() as draft:
        with pytest.raises(PublicationError, match="this way"):
            draft.upsert("Log", pairs(spark, ("a", 2)), ["key"])
        with pytest.raises(PublicationError, match="this way"):
            draft.replace_partitions("Log", pairs(spark, ("a", 2)), col("key"))
        with pytest.raises(PublicationError, match="this way"):
            draft.append("Parts", pairs(spark, ("a", 2)))
        with pytest.raises(PublicationError, match="columns"):
            draft.append("Log", pairs(spark, ("a", 2)).withColumn("value", lit("text")))


def test_scratch_scope_deletes_only_its_own_files(spark):
    def files_exist(df) -> bool:
        return all(Path(urlsplit(uri).path).exists() for uri in df.inputFiles())

    unscoped_df = stored(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            stored(spark.range(1)),
            *run_concurrently(spark, lambda: stored(spark.range(1))),
        ]
        assert all(map(files_exist, scoped_dfs))
    assert files_exist(unscoped_df) and not any(map(files_exist, scoped_dfs))


def test_cluster_session_never_falls_back_to_local_folder():
    def make_cluster_session(settings: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
