"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss.

This is the only module that deletes data, and it only deletes folders that it created itself.
"""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.filesystem import SharedPath, literally


class _ScratchFolder(SharedPath):
    """A temporary folder with a unique random name, so it cannot contain anyone else's data."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_folder(spark, prefix))
        self.make_folder()
        self._filesystem.deleteOnExit(self._path)

    def release(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


_scoped_folders: ContextVar[list[_ScratchFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tillstar-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillstar/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when the application or the enclosing :func:`scratch_scope` exits."""
    folder = _ScratchFolder(spark, prefix)
    _scoped_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. A streaming job would otherwise accumulate them."""
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.release()


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to truncate its lineage. Cheaper than :func:`stored` for aggregates and loops."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a Parquet table in a folder from :func:`create_scratch_folder`.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size, which
    Spark uses to decide whether to broadcast it. Prefer this for order lines and lookup tables.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literally(path))


def materialize_partitions(
    df: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Like :func:`stored`, but partition by ``column`` and return one table per value. Values must be path-safe.

    Each table has its own size estimate, so a small one is broadcast regardless of the size of the others.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    schema = df.drop(column).schema
    df.write.partitionBy(column).parquet(path)
    folders = {value: SharedPath(spark, f"{path}/{column}={value}") for value in values}
    for folder in folders.values():
        folder.make_folder()
    return {
        value: spark.read.schema(schema).parquet(literally(str(folder)))
        for value, folder in folders.items()
    }
