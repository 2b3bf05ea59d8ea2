"""Read and validate CSV exports that may have been corrupted or re-saved. Malformed data is never repaired."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    get,
    is_valid_utf8,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillstar.errors import ValidationError
from tillstar.operators.staging import with_pushdown_barrier
from tillstar.schema import EXPORT_HEADINGS, FACT_COLUMNS, TEXT
from tillstar.sources.csv_export import (
    NULLABLE_COLUMNS,
    build_header_record,
    try_parse_field,
)
from tillstar.sources.csv_records import (
    hash_header,
    read_records,
    split_fields,
    unquote,
)
from tillstar.sources.scratch import stored

_MAX_FILES_IN_ERROR = 5


@dataclass(frozen=True)
class CsvValidationResult:
    """The typed ``rows`` of all files with their ``source_file``, and the ``rejected`` files with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def validate_csv_files(
    spark: SparkSession, folder: str, schema: StructType, open_once: bool = False
) -> CsvValidationResult:
    """Parse and validate a file, or all files under a folder, with parallelism based on input size.

    Each file must start with the expected header, and every value must match the export format. Fact fields,
    numbers, dates and dimension keys must not be empty. Use ``open_once`` when reading many small files;
    see :func:`read_records`.
    """
    raw_csv = read_records(spark, folder, open_once)
    records = stored(_parse_records(raw_csv.records, schema))
    rows = records.filter(~col("is_headings")).select(
        "source_file", *schema.fieldNames()
    )
    return CsvValidationResult(
        rows, _find_rejected_files(records, raw_csv.files, schema)
    )


def read_validated_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a CSV file or folder. Raise if :func:`validate_csv_files` rejects any files, listing the first few."""
    result = validate_csv_files(spark, folder, schema)
    if rejected_sample := result.rejected.orderBy("source_file").take(
        _MAX_FILES_IN_ERROR
    ):
        raise ValidationError(
            f"Malformed CSV in {folder}: "
            + "; ".join(f"{name}: {reason}" for name, reason in rejected_sample)
        )
    return result.rows.drop("source_file")


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    columns = schema.fieldNames()
    fields = split_fields(col("record")).alias("fields")
    tokenized = records.select(
        "source_file", is_valid_utf8("record").alias("is_utf8"), fields
    )
    values = {
        column: unquote(get("fields", index)) for index, column in enumerate(columns)
    }
    raw_rows = (
        with_pushdown_barrier(tokenized)
        .withColumns({**values, "field_count": array_size("fields")})
        .drop("fields")
    )
    expected_header = lit([EXPORT_HEADINGS[column] for column in columns])
    is_header = col("field_count").eqNullSafe(len(columns)) & (
        array(*columns) == expected_header
    )
    return with_pushdown_barrier(raw_rows).withColumns(
        {"is_headings": is_header} | {f.name: try_parse_field(f) for f in schema}
    )


def _find_rejected_files(
    records: DataFrame, files: DataFrame, schema: StructType
) -> DataFrame:
    is_header = col("is_headings")
    field_count = col("field_count")
    starts_with_header = F.max("opening") == hash_header(
        lit(build_header_record(schema.fieldNames()))
    )
    reason = (
        when(count(is_header) == 0, "empty file")
        .when(bool_or(~col("is_utf8")), "invalid encoding")
        .when(~starts_with_header | ~bool_or(is_header), "wrong headings")
        .when(count(field_count) < count(is_header), "unclosed or misplaced quote")
        .when(bool_or(field_count != len(schema)), "wrong number of fields")
        .when(count_if(is_header) > 1, "headings among the records")
    )
    for field in (field for field in schema if field.name not in NULLABLE_COLUMNS):
        is_invalid = col(field.name).isNull()
        if field.dataType == TEXT and field.name in (schema[0].name, *FACT_COLUMNS):
            is_invalid |= col(field.name) == ""
        reason = reason.when(
            bool_or(~is_header & is_invalid),
            f"empty or invalid {EXPORT_HEADINGS[field.name]}",
        )
    file_results = (
        records.unionByName(files, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(reason.alias("reason"))
    )
    return file_results.filter(col("reason").isNotNull())
