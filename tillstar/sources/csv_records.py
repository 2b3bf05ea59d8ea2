"""Read multiline CSV records in parallel, even from a single large file.

In multiline mode, Spark's CSV reader assigns each file to a single task. It also silently repairs
malformed input. This module reads files as plain text, which is splittable. A line with an odd number
of quotes toggles the quote state, so a running count of these toggles identifies record boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from tillstar.functions.text import matches_fully
from tillstar.sources.files import list_scanned_files, get_relative_path
from tillstar.sources.filesystem import literally
from tillstar.sources.scratch import stored

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_SPLIT_KEYS = ["source_file", "split"]


@dataclass(frozen=True)
class CsvRecords:
    """Each raw ``record`` with its ``source_file``, and each file with its header hash in ``opening``.

    The hash is :func:`hash_header` of the file's first non-blank line, or null if there is none.
    """

    records: DataFrame
    files: DataFrame


def read_records(
    spark: SparkSession, folder: str, open_once: bool = False
) -> CsvRecords:
    """Read all raw records under a folder, dropping byte order marks, record terminators and blank lines.

    A first pass counts the quotes in each file split. Only splits that contain part of a multiline
    record are then shuffled; in all others, each line is already a complete record. An unclosed quote
    ends parsing of the file, and its line is returned as a malformed last record. ``open_once``
    materializes the lines for later passes, which is cheaper than reopening many small files.
    """
    scan = spark.read.text(literally(folder), lineSep="\n", recursiveFileLookup=True)
    text = col("value")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    split_offset = col("_metadata.file_block_start").alias("split")
    quote_parity = (quote_count % 2).alias("toggles")
    lines = scan.select(
        col("_metadata.file_path").alias("source_file"),
        split_offset,
        quote_parity,
        text,
    )
    if open_once:
        lines = stored(_with_line_ids(lines))
    is_non_blank = ~text.isin("", "\r")
    source_file = get_relative_path(spark, folder, col("source_file")).alias(
        "source_file"
    )

    observation = Observation()
    split_stats = stored(
        _compute_split_stats(lines, is_non_blank).observe(
            observation, count_if("tangled").alias("tangled")
        )
    )
    if observation.get["tangled"]:
        multiline_splits = stored(
            split_stats.filter("tangled").select(
                *_SPLIT_KEYS, "earlier_toggles", "file_toggles"
            )
        )
        single_line_records = lines.join(
            multiline_splits, _SPLIT_KEYS, "left_anti"
        ).select("source_file", text)
        lines = single_line_records.unionByName(
            _merge_multiline_records(
                _with_line_ids(lines).join(multiline_splits, _SPLIT_KEYS)
            )
        )
    records = lines.filter(is_non_blank).select(
        source_file, _strip_carriage_return(text).alias("record")
    )

    first_line_hashes = split_stats.filter(col("opening").isNotNull()).select(
        source_file, "split", "opening"
    )
    files = first_line_hashes.unionByName(
        list_scanned_files(scan, folder), allowMissingColumns=True
    ).groupBy("source_file")
    return CsvRecords(records, files.agg(min_by("opening", "split").alias("opening")))


def hash_header(line: Column) -> Column:
    """Hash a line with its quotes removed. Spark can hash-aggregate a number, whereas a string forces a sort."""
    return xxhash64(replace(_strip_carriage_return(line), lit('"')))


def _with_line_ids(lines: DataFrame) -> DataFrame:
    return (
        lines
        if "line" in lines.columns
        else lines.withColumn("line", monotonically_increasing_id())
    )


def _compute_split_stats(lines: DataFrame, is_non_blank: Column) -> DataFrame:
    """Compute each split's first non-blank line hash, preceding and file-wide toggle counts, and multiline flag."""
    file_window = Window.partitionBy("source_file")
    toggles = col("toggles")
    first_line_hash = min_by(hash_header(col("value")), when(is_non_blank, col("line")))
    return (
        _with_line_ids(lines)
        .groupBy(*_SPLIT_KEYS)
        .agg(F.sum(toggles).alias("toggles"), first_line_hash.alias("opening"))
        .withColumn(
            "earlier_toggles",
            F.sum(toggles).over(file_window.orderBy("split")) - toggles,
        )
        .withColumn("file_toggles", F.sum(toggles).over(file_window))
        .withColumn("tangled", (toggles > 0) | (col("earlier_toggles") % 2 == 1))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, leaving single-line records unchanged."""
    running_window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    toggle_count = col("seen")
    is_toggle = col("toggles") == 1
    in_quotes = toggle_count % 2 == 1
    annotated_lines = lines.withColumn(
        "seen", F.sum("toggles").over(running_window) + col("earlier_toggles")
    )
    sorted_lines = array_sort(collect_list(struct("split", "line", "value")))
    merged = (
        annotated_lines.filter(
            is_toggle | in_quotes & (toggle_count < col("file_toggles"))
        )
        .groupBy("source_file", ceil(toggle_count / 2).alias("span"))
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    return (
        annotated_lines.filter(~(is_toggle | in_quotes))
        .select("source_file", "value")
        .unionByName(merged.drop("span"))
    )


def _strip_carriage_return(text: Column) -> Column:
    without_last_byte = (
        text.cast("binary").substr(lit(1), octet_length(text) - 1).cast("string")
    )
    return when(text.endswith("\r"), without_last_byte).otherwise(text)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed."""
    is_plain = ~record.contains('"') & ~record.contains("\r")
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(is_plain, split(record, ",")).when(
        matches_fully(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded quotes in a field from :func:`split_fields`."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
