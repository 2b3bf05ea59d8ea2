"""Read and write the CSV dialect that the dashboard loads.

Every file is UTF-8 with a byte order mark, a header row and LF line endings. Monetary values have two
decimal places. Fields are quoted only if they contain a comma, a quote or a line break.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, raise_error, when
from pyspark.sql.types import StructField, StructType

from tillstar.functions.dates import YEAR
from tillstar.functions.text import matches_fully
from tillstar.schema import DATE, EXPORT_HEADINGS, MONEY, TEXT, INTEGER
from tillstar.sources.filesystem import literally

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# An empty field is read as null in these columns, and as an empty string in other string columns.
NULLABLE_COLUMNS = ("province", "region")

# A multiline CSV file is read by a single task, so cap the file size.
_RECORDS_PER_FILE = 1_000_000
_CSV_OPTIONS = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd"}
# The export format of each type. Spark's casts alone would also accept padding, plus signs and exponents.
_VALUE_PATTERNS = {
    INTEGER: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(?:\.[0-9]{1,2})?",
    DATE: rf"{YEAR}-[0-9]{{2}}-[0-9]{{2}}",
}


def build_header_record(columns: Iterable[str]) -> str:
    """Build the CSV header row for the given columns."""
    return ",".join(EXPORT_HEADINGS[column] for column in columns)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a star schema table to a new folder, with one or more files per task."""
    first_header, *other_headers = (EXPORT_HEADINGS[column] for column in df.columns)
    df.toDF(BYTE_ORDER_MARK + first_header, *other_headers).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # The writer quotes a record that starts with the comment character, so use a comma, which is quoted anyway.
        comment=",",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(folder)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read :func:`write_csv` output in a single pass. A header mismatch or malformed value fails the job.

    For files that may have been modified externally, use :mod:`tillstar.sources.csv_tables`, which also
    validates quoting and splits large files.
    """
    string_schema = StructType(
        [StructField(EXPORT_HEADINGS[name], TEXT) for name in schema.fieldNames()]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    records = reader.csv(
        [literally(path) for path in ([paths] if isinstance(paths, str) else paths)],
        string_schema,
    )
    return records.toDF(*schema.fieldNames()).select(
        [_parse_field_strict(field).alias(field.name) for field in schema]
    )


def try_parse_field(field: StructField) -> Column:
    """Parse the string column for ``field``, returning null if the value does not match the export format."""
    raw_value = col(field.name)
    if field.dataType != TEXT:
        return when(
            matches_fully(raw_value, _VALUE_PATTERNS[field.dataType]),
            raw_value.try_cast(field.dataType),
        )
    return nullif(raw_value, lit("")) if field.name in NULLABLE_COLUMNS else raw_value


def _parse_field_strict(field: StructField) -> Column:
    if field.name in NULLABLE_COLUMNS:
        return try_parse_field(field)
    parse_error = raise_error(
        f"Malformed record: {EXPORT_HEADINGS[field.name]} is empty or invalid"
    )
    return coalesce(
        try_parse_field(field), lit("") if field.dataType == TEXT else parse_error
    )
