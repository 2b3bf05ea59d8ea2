"""Read source files from folders, and restore files archived as table rows."""

import json
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from tillstar.sources.filesystem import SharedPath, literally, list_scanned_uris
from tillstar.workers import register_module_by_value

register_module_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# File systems limit file names to 255 bytes.
_MAX_PATH_SEGMENT_LENGTH = 200
_SEGMENT_CONTINUATION = "+/"


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the file or folder does not exist."""
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"No such file or folder: {path}")


def get_relative_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Return a file's path relative to ``folder``, or its base name if ``folder`` is the file itself."""
    prefix = unquote(urlsplit(SharedPath(spark, folder).uri).path).rstrip("/") + "/"
    encoded_path = regexp_replace(file_uri, r"^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(prefix) + 1))
    return when(path.startswith(prefix), relative_path).otherwise(
        substring_index(path, "/", -1)
    )


def _select_file_contents(scan: DataFrame, folder: str) -> DataFrame:
    source_file = get_relative_path(
        scan.sparkSession, folder, col("_metadata.file_path")
    )
    return scan.select(source_file, "content").toDF("source_file", "file_bytes")


def list_scanned_files(scan: DataFrame, folder: str) -> DataFrame:
    """Return the ``source_file`` of every input file in a scan, including empty files that produce no rows."""
    return list_scanned_uris(scan).select(
        get_relative_path(scan.sparkSession, folder, col("uri")).alias("source_file")
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a file, or all files under a folder, as ``source_file`` and ``file_bytes``, using a single listing."""
    require_path(spark, folder)
    scan = spark.read.format("binaryFile").load(
        literally(folder), recursiveFileLookup=True
    )
    non_empty_files = _select_file_contents(scan, folder)
    empty_files = list_scanned_files(scan, folder).join(
        non_empty_files.select("source_file"), "source_file", "left_anti"
    )
    return non_empty_files.unionByName(empty_files.withColumn("file_bytes", lit(b"")))


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive under a folder. Empty files are skipped; see :func:`list_batch_files`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.load(
        literally(folder), recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return _select_file_contents(file_stream, folder)


def list_batch_files(
    spark: SparkSession, folder: str, checkpoint: str, batch_id: int
) -> DataFrame:
    """Return the ``source_file`` of every file in a :func:`read_file_stream` micro-batch, including empty files.

    Paths are read from the stream's checkpoint to avoid listing the folder again.
    """

    def read_log_offset(batch: int) -> int:
        offset_path = SharedPath(spark, f"{checkpoint}/offsets/{batch}")
        return (
            json.loads(offset_path.read_text().splitlines()[-1])["logOffset"]
            if batch >= 0
            else -1
        )

    offsets = range(read_log_offset(batch_id - 1) + 1, read_log_offset(batch_id) + 1)
    log_paths = [
        f"{checkpoint}/sources/0/{offset}{suffix}"
        for offset in offsets
        for suffix in ("", ".compact")
    ]
    log_paths = [
        literally(path) for path in log_paths if SharedPath(spark, path).exists()
    ]
    files = spark.read.json(log_paths, "path string, batchId bigint").filter(
        col("batchId") >= offsets.start
    )
    return files.select(
        get_relative_path(spark, folder, col("path")).alias("source_file")
    ).distinct()


def restore_files(
    archive: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each archived ``file_bytes`` value to a file from the executors.

    Characters that are invalid in a file name, or that would hide the file from Spark, are
    percent-encoded. Long names are split across nested folders. :func:`decode_restored_path`
    reverses both steps.
    """
    target = SharedPath(archive.sparkSession, folder)
    target.make_folder()
    subfolder = lit("") if subfolder is None else subfolder
    files = archive.select(subfolder.alias("subfolder"), "source_file", "file_bytes")
    files.mapInArrow(partial(_write_files, target.uri), "files bigint").count()


def decode_restored_path(source_file: Column) -> Column:
    """Decode a restored file's path to its original name in the archive."""
    return url_decode(
        substring_index(replace(source_file, lit(_SEGMENT_CONTINUATION)), "/", -1)
    )


def _encode_restored_path(source_file: str) -> str:
    encoded = quote(source_file, safe="")
    parts = (
        encoded[i : i + _MAX_PATH_SEGMENT_LENGTH]
        for i in range(0, len(encoded), _MAX_PATH_SEGMENT_LENGTH)
    )
    return _SEGMENT_CONTINUATION.join(
        re.sub(r"\A[_.]|_\Z", lambda match: f"%{ord(match[0]):02X}", part)
        for part in parts
    )


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        folder_uri.replace("s3a://", "s3://", 1)
    )
    for batch in batches:
        for subfolder, source_file, content in zip(*batch.columns):
            base = f"{root}/{subfolder.as_py()}".rstrip("/")
            folder, _, name = (
                f"{base}/{_encode_restored_path(source_file.as_py())}".rpartition("/")
            )
            # Write to a temporary path so a failed task cannot leave a partial file at the final path.
            temp_path = f"{folder}/.{uuid4().hex}"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch({"files": [batch.num_rows]})
