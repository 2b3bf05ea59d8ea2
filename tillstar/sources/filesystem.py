"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def literally(path: str) -> str:
    """Escape glob characters so Spark's readers do not treat a path like ``sales [final]`` as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def list_scanned_uris(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file in a scan. The listing stays in the JVM, which already holds it."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class SharedPath:
    """A file or folder on any storage accessible to the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._filesystem.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def read_text(self) -> str:
        with closing(self._filesystem.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_with_text(self, text: str) -> None:
        """Atomically create a new file containing ``text``."""
        self._pending(text).move_to(self)

    def update_text(self, text: str) -> None:
        """Overwrite the file's contents, atomically if the storage supports atomic renames."""
        temp_path = self._pending(text)
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        if not self._filesystem.rename(temp_path._path, self._path):
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._path.toUri(), self._filesystem.getConf()
            )
            context.rename(temp_path._path, self._path, options)

    def _pending(self, text: str) -> "SharedPath":
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.pending")
        with closing(self._filesystem.create(temp_path._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        return temp_path
