"""Versioned tables with atomic multi-table commits.

Each run writes to its own folder and then commits a small numbered manifest listing the folders
that make up each table. Readers use the highest-numbered manifest. An incomplete run has no manifest,
so it is invisible to readers and needs no cleanup. Nothing is overwritten or deleted.

    <folder>/_versions/00000002.json
    <folder>/run-00000002-<random>/FactSales/part-...
"""

import dataclasses
import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, collect_set, count, desc, lit, row_number
from pyspark.sql.types import StructType

from tillstar.concurrency import run_concurrently
from tillstar.errors import PublicationError
from tillstar.session import default_settings
from tillstar.sources.csv_export import read_csv, write_csv
from tillstar.sources.filesystem import SharedPath, literally

log = logging.getLogger(__name__)

# Fan-in for tiered compaction: this many folders of one tier are merged into one folder of the next. The
# number of folders a reader opens then grows only logarithmically as a stream appends to the table.
FOLDERS_PER_MERGE = 8

_VERSION = "_version"
_DELETED = "_deleted"
_PARTITION = "part"
# With one open writer per partition, a task does not need to sort its rows before writing.
_PARTITION_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


@dataclass(frozen=True)
class TableEntry:
    """A table's manifest entry, including its folders by partition or run and its upsert keys."""

    schema: dict
    folders: dict[str, str]
    file_format: str = "parquet"
    keys: Sequence[str] = ()
    additions: int = 0
    partitioned: bool = False


@dataclass
class Version:
    """A snapshot of the published tables as of one run. Version 0 means nothing has been published yet."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    rows_written: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def require(self, name: str) -> TableEntry:
        """Return a table's manifest entry, or raise ``PublicationError`` if it is missing."""
        if name not in self.tables:
            raise PublicationError(f"No table {name} is published in {self.root}")
        return self.tables[name]

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's folder paths, optionally limited to the given partitions."""
        paths = self.require(name).folders
        return [
            f"{self.root}/{paths[label]}"
            for label in paths
            if partitions is None or label in partitions
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        df = self._current_rows(name, partitions)
        return (
            df.filter(~col(_DELETED)).drop(_VERSION, _DELETED)
            if self.tables[name].keys
            else df
        )

    def _current_rows(self, name: str, partitions: Collection[str] | None) -> DataFrame:
        folders = self.folders(name, partitions)
        entry = self.tables[name]
        schema = StructType.fromJson(entry.schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        if entry.file_format == "csv":
            return read_csv(self.spark, folders, schema)
        df = self.spark.read.schema(schema).parquet(*map(literally, folders))
        if not entry.keys or len(folders) == 1:
            return df
        newest_first = Window.partitionBy(*entry.keys).orderBy(desc(_VERSION))
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )


class DraftVersion(Version):
    """The next version, writable and not yet committed."""

    def __init__(self, base: Version):
        super().__init__(
            base.spark,
            base.root,
            base.number + 1,
            dict(base.tables),
            notes=dict(base.notes),
        )
        self._run = f"run-{self.number:08d}-{uuid4().hex[:12]}"

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Replace the entire table with ``df``, written as Parquet or as a CSV export."""
        self.tables[name] = TableEntry(
            df.schema.jsonValue(), self._write(name, df, file_format), file_format
        )

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, name, df, file_format)
                for name, df in tables.items()
            ),
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        return self._add(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        delete_if: Column | None = None,
    ) -> DataFrame:
        """Insert, update or delete one row per key. Write only the changes and return the upserted rows as stored."""
        is_deleted = lit(False) if delete_if is None else delete_if
        return self._add(
            name,
            df.withColumns({_VERSION: lit(self.number), _DELETED: is_deleted}),
            keys,
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        label: Column,
        labels: Collection[str] = (),
        retained: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop those in ``labels`` that received no rows.

        ``label`` is a row's partition value as a path-safe string, such as its month. ``retained`` holds existing
        rows to keep, read from those partitions. They are already partitioned, so they are written without a shuffle.
        """
        entry = self._entry_to_change(name, df, partitioned=True)
        folder = f"{self._run}/{name}"
        observation = Observation()
        partitioned_df = df.withColumn(_PARTITION, label).hint("rebalance", _PARTITION)
        if retained is not None:
            partitioned_df = retained.withColumn(_PARTITION, label).unionByName(
                partitioned_df
            )
        observed_df = partitioned_df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(_PARTITION).alias("labels"),
        )
        with default_settings(self.spark, _PARTITION_SETTINGS):
            observed_df.write.partitionBy(_PARTITION).parquet(f"{self.root}/{folder}")
        existing_folders = {
            value: path for value, path in entry.folders.items() if value not in labels
        }
        new_folders = {
            value: f"{folder}/{_PARTITION}={value}"
            for value in sorted(observation.get["labels"])
        }
        self.tables[name] = dataclasses.replace(
            entry, folders=existing_folders | new_folders
        )
        self.rows_written[name] = observation.get["rows"]

    def _entry_to_change(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        partitioned: bool = False,
    ) -> TableEntry:
        """Return the table's entry, or a new one. Raise on a format, key, partitioning or schema mismatch."""
        entry = self.tables.get(name) or TableEntry(
            df.schema.jsonValue(), {}, keys=keys, partitioned=partitioned
        )
        if (entry.file_format, list(entry.keys), entry.partitioned) != (
            "parquet",
            list(keys),
            partitioned,
        ):
            raise PublicationError(f"{name} was not written for being changed this way")
        expected = StructType.fromJson(entry.schema).simpleString()
        actual = df.schema.simpleString()
        if expected != actual:
            raise PublicationError(f"{name} has the columns {expected}, not {actual}")
        return entry

    def _add(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        entry = self._entry_to_change(name, df, keys)
        new_folders = self._write(name, df)
        self.tables[name] = dataclasses.replace(
            entry, folders=entry.folders | new_folders, additions=entry.additions + 1
        )
        written_df = self.read(name, new_folders)
        self._merge_newest_folders(name)
        return written_df

    def _merge_newest_folders(self, name: str) -> None:
        """Compact the newest folders, one tier per trailing zero of ``additions`` in base ``FOLDERS_PER_MERGE``."""
        entry = self.tables[name]
        folder = f"{self._run}/{name}-merged"
        merge_count, additions = 1, entry.additions
        while additions % FOLDERS_PER_MERGE == 0:
            merge_count = merge_count + FOLDERS_PER_MERGE - 1
            additions = additions // FOLDERS_PER_MERGE
        if merge_count > 1:
            self._current_rows(name, list(entry.folders)[-merge_count:]).write.parquet(
                f"{self.root}/{folder}"
            )
            older_folders = dict(list(entry.folders.items())[:-merge_count])
            self.tables[name] = dataclasses.replace(
                entry, folders=older_folders | {self._run: folder}
            )

    def _write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> dict[str, str]:
        folder = f"{self._run}/{name}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        if file_format == "csv":
            write_csv(observed_df, f"{self.root}/{folder}")
        elif file_format == "parquet":
            observed_df.write.parquet(f"{self.root}/{folder}")
        else:
            raise ValueError(
                f"Unknown file format {file_format!r}; choose csv or parquet"
            )
        self.rows_written[name] = observation.get["rows"]
        return {self._run: folder}


class Publication:
    """A folder of versioned tables, with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def latest(self) -> Version:
        """Return the latest committed version. The snapshot remains readable after later commits."""
        number = self._latest_number()
        return self.version(number) if number else Version(self.spark, self.folder)

    def version(self, number: int) -> Version:
        """Load the snapshot with the given version number. Versions start at 1."""
        if not self._manifest(number).exists():
            raise PublicationError(f"There is no version {number} of {self.folder}")
        manifest = json.loads(self._manifest(number).read_text())
        tables = {
            name: TableEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(
            self.spark,
            self.folder,
            number,
            tables,
            manifest["rows_written"],
            manifest["notes"],
        )

    @contextmanager
    def update(self, from_scratch: bool = False) -> Iterator[DraftVersion]:
        """Yield a draft of the next version, and commit it only if the block exits without an error.

        The draft inherits the tables and notes of the latest version, unless ``from_scratch`` is set.
        """
        base = self.latest()
        draft = DraftVersion(
            dataclasses.replace(base, tables={}, notes={}) if from_scratch else base
        )
        yield draft
        tables = {name: asdict(entry) for name, entry in draft.tables.items()}
        manifest = {
            "rows_written": draft.rows_written,
            "notes": draft.notes,
            "tables": tables,
        }
        try:
            self._manifest(draft.number).create_with_text(
                json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise PublicationError(
                f"Another run published version {draft.number} of {self.folder}"
            ) from error
        log.info(
            "Published version %d of %s; rows written: %s",
            draft.number,
            self.folder,
            draft.rows_written,
        )

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> Version:
        """Atomically replace the given tables in one new version."""
        with self.update() as draft:
            draft.replace_all(tables, file_format)
        return draft

    def _manifest(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_versions/{number:08d}.json")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. A stream commits many, numbered without gaps."""
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._manifest(mid).exists() else (low, mid)
        return low
