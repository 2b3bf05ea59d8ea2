"""Handle rows that fail validation: count violations, quarantine the rows, or fail their source file."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    when,
)

from tillstar.errors import ValidationError
from tillstar.operators.staging import build_spine, union_all
from tillstar.quality.cells import cell_text, with_numeric_cells
from tillstar.quality.cleaning import (
    RULES,
    filter_valid_rows,
    broken_rules,
    is_valid,
    validate_rows,
    rule_name_at,
    rule_order,
)
from tillstar.quality.free_form import with_recovered_cells
from tillstar.quality.headings import conform_columns, with_row_locator
from tillstar.schema import CELL_COLUMNS, ROW_KEY_COLUMNS
from tillstar.sources.publication import Publication
from tillstar.sources.scratch import checkpoint_dataframe, stored

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


@dataclass(frozen=True)
class CleanedFeed:
    """The result of cleaning a raw table: materialized rows with validation results, and data quality metrics."""

    judged: DataFrame
    rows_read: int
    invalid_rows: int
    repaired_hours: int

    @property
    def lines(self) -> DataFrame:
        """The valid rows, cast to their target types."""
        return filter_valid_rows(self.judged)

    @property
    def quarantine(self) -> DataFrame:
        """The invalid rows, with their raw values."""
        return quarantined(self.judged)

    @property
    def counts(self) -> dict[str, int]:
        """Data quality metrics to record in a published version's metadata."""
        return {
            "rows_read": self.rows_read,
            "rows_quarantined": self.invalid_rows,
            "repaired_hours": self.repaired_hours,
        }

    def require_rows(self) -> None:
        """Raise ``ValidationError`` if the table is empty."""
        if not self.rows_read:
            raise ValidationError("The sales table has no rows")

    def require_valid(self) -> None:
        """Raise ``ValidationError`` for the first violated rule in rule order, listing sample failing rows."""
        if not self.invalid_rows:
            return
        invalid_df = self.judged.filter(~is_valid()).select(
            "failed_rule", *ROW_KEY_COLUMNS
        )
        samples = invalid_df.orderBy(
            rule_order(col("failed_rule")), *ROW_KEY_COLUMNS
        ).take(SAMPLE_ROWS)
        rule = samples[0].failed_rule
        locations = ", ".join(
            f"{row.source_file}:{row.source_row}"
            for row in samples
            if row.failed_rule == rule
        )
        raise ValidationError(f"Missing or invalid {rule} at {locations}")


def clean_feed(
    df: DataFrame, free_form: bool = False, numeric_text: bool = False
) -> CleanedFeed:
    """Validate a raw sales table's columns, clean its rows and collect metrics. Extra columns are preserved.

    ``free_form`` also accepts dates and times whose format must be inferred. ``numeric_text`` also
    accepts serial dates and day fractions stored as strings.
    """
    raw_df = with_row_locator(conform_columns(df))
    if numeric_text:
        raw_df = with_numeric_cells(raw_df)
    if free_form:
        raw_df = with_recovered_cells(raw_df)
    passthrough_columns = [
        f"`{column.replace('`', '``')}`"
        for column in raw_df.columns
        if column not in CELL_COLUMNS
    ]
    metrics = Observation()
    validated_df = validate_rows(
        raw_df, passthrough_columns, with_raw_cells=True
    ).observe(
        metrics,
        count("*").alias("rows_read"),
        count("failed_rule").alias("invalid_rows"),
        count_if(is_valid() & col("hour_repaired")).alias("repaired_hours"),
    )
    feed = CleanedFeed(stored(validated_df), **metrics.get)
    level = (
        logging.WARNING if feed.invalid_rows or feed.repaired_hours else logging.INFO
    )
    log.log(
        level,
        "Read %(rows_read)d rows: %(invalid_rows)d invalid, %(repaired_hours)d hours repaired",
        metrics.get,
    )
    return feed


def clean_sales(
    df: DataFrame, free_form: bool = False, numeric_text: bool = False
) -> DataFrame:
    """Return the cleaned rows of a raw sales table. Raise if it is empty or any row fails validation."""
    feed = clean_feed(df, free_form, numeric_text)
    feed.require_rows()
    feed.require_valid()
    return feed.lines


def quarantined(validated_df: DataFrame) -> DataFrame:
    """Return invalid rows with their raw values and all ``broken_rules``. The input must include raw cells."""
    invalid_df = validated_df.filter(~is_valid()).withColumn(
        "broken_rules", broken_rules()
    )
    return (
        invalid_df.drop(*CELL_COLUMNS, "hour_repaired").select("*", "raw.*").drop("raw")
    )


def quarantine_feed(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the feed's invalid rows as ``Quarantine``, replacing any previous output, and return them."""
    invalid_df = quarantined(validate_rows(raw_df, with_raw_cells=True))
    return (
        Publication(raw_df.sparkSession, output_dir)
        .publish({"Quarantine": invalid_df})
        .read("Quarantine")
    )


def list_violations(quarantine_df: DataFrame) -> DataFrame:
    """Return one row per quarantined row and violated rule, with the invalid value as text."""
    rule = col("rule_name")
    cell_texts = [
        when(rule == name, cell_text(col(name), quarantine_df.schema[name].dataType))
        for name in RULES
    ]
    return quarantine_df.withColumn("rule_name", explode("broken_rules")).select(
        *ROW_KEY_COLUMNS,
        rule,
        coalesce(*cell_texts).alias("cell_text"),
        (rule == col("failed_rule")).alias("is_first"),
        size("broken_rules").cast("bigint").alias("faults"),
    )


def count_violations(raw_df: DataFrame) -> DataFrame:
    """Return failing row and file counts and the first failing row per rule, including rules with no violations."""
    violations_df = list_violations(
        quarantined(validate_rows(raw_df, with_raw_cells=True))
    )
    per_file_df = violations_df.groupBy("rule_name", "source_file").agg(
        count("*").alias("bad_rows"),
        count_if(col("cell_text").isNull()).alias("empty_cells"),
        count_if(col("faults") == 1).alias("only_fault"),
        F.min("source_row").alias("first_row"),
    )
    return (
        union_all([per_file_df, build_spine(raw_df.sparkSession, rule_name=RULES)])
        .groupBy("rule_name", rule_order(col("rule_name")).alias("rule_order"))
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("bad_rows", "empty_cells", "only_fault")
            ],
            count("source_file").alias("bad_files"),
            F.min("source_file").alias("first_file"),
            min_by("first_row", "source_file").alias("first_row"),
        )
    )


def validate_files(validated_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each source file's pass/fail status, first violated rule and up to five sample row numbers.

    ``extra_aggs`` are additional sums or counts to compute per file in the same pass.
    """
    # Partial aggregation reduces a file's valid rows to a single count before the shuffle.
    counts_df = checkpoint_dataframe(
        validated_df.groupBy(
            "source_file",
            rule_order(col("failed_rule")).alias("rule"),
            when(~is_valid(), col("source_row")).alias("bad_row"),
        ).agg(
            count("*").alias("count"),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )
    sums = [F.sum(name).alias(name) for name in extra_aggs]
    failed_count = min_by("count", "rule").alias("failed")
    files_df = (
        counts_df.groupBy("source_file", "rule")
        .agg(F.sum("count").alias("count"), *sums)
        .groupBy("source_file")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("rule").alias("rule"),
            failed_count,
            *sums,
        )
    )
    sample_window = Window.partitionBy("source_file", "rule").orderBy("bad_row")
    samples_df = (
        counts_df.filter(col("rule").isNotNull())
        .withColumn("nth", row_number().over(sample_window))
        .filter(col("nth") <= SAMPLE_ROWS)
        .groupBy("source_file", "rule")
        .agg(
            array_join(
                sort_array(collect_list("bad_row")).cast("array<string>"), ", "
            ).alias("sample_rows")
        )
    )
    return files_df.join(samples_df, ["source_file", "rule"], "left").select(
        "source_file",
        "row_count",
        col("rule").isNull().alias("passed"),
        rule_name_at(col("rule")).alias("failed_rule"),
        coalesce("failed", lit(0)).alias("failed_rows"),
        "sample_rows",
        *extra_aggs,
    )
