"""Backfill a streaming job from a stored table.

Historical data is moved into the stream's input folder in chronological chunks (waves). The job runs once
per wave and stops when it has caught up, like a scheduled run, so no micro-batch has to hold the full history.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from tillstar.session import STREAM_SETTINGS, default_settings
from tillstar.sources.files import restore_files
from tillstar.sources.filesystem import SharedPath
from tillstar.sources.scratch import create_scratch_folder, scratch_scope
from tillstar.sources.tables import spread, read_parquet_stream

_MIN_ROWS_PER_FILE = 10_000


def replay_rows(
    df: DataFrame,
    arrival_column: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_waves: int = 3,
) -> None:
    """Stream all rows of ``df`` through ``job`` in waves ordered by a date or timestamp column."""
    spark = df.sparkSession
    with scratch_scope():
        scratch_folder = create_scratch_folder(spark, "replay")
        # Aim for at least one file per core in each wave so that micro-batches do not leave cores idle.
        rows_per_file = max(
            df.count() // (num_waves * spark.sparkContext.defaultParallelism) + 1,
            _MIN_ROWS_PER_FILE,
        )
        waves_df = spread(df, arrival_column).withColumn(
            "wave", _assign_wave(df, arrival_column, num_waves)
        )
        waves_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "wave"
        ).parquet(f"{scratch_folder}/waiting")
        # The job needs one micro-batch even when the input is empty, or it would publish no tables.
        if not (
            first_wave_path := SharedPath(spark, f"{scratch_folder}/waiting/wave=0")
        ).exists():
            df.limit(0).write.parquet(str(first_wave_path))
        _replay_waves(
            spark,
            scratch_folder,
            num_waves,
            lambda input_folder: job(
                read_parquet_stream(spark, input_folder, df.schema)
            ),
        )


def replay_files(
    archive_df: DataFrame, job: Callable[[str], DataStreamWriter], num_waves: int = 3
) -> None:
    """Replay all archived files in waves ordered by ``received_at``, passing ``job`` the folder to watch."""
    spark = archive_df.sparkSession
    with scratch_scope():
        scratch_folder = create_scratch_folder(spark, "replay")
        restore_files(
            archive_df,
            f"{scratch_folder}/waiting",
            format_string(
                "wave=%d", _assign_wave(archive_df, "received_at", num_waves)
            ),
        )
        _replay_waves(spark, scratch_folder, num_waves, job)


def _assign_wave(df: DataFrame, arrival_column: str, num_waves: int) -> Column:
    """Return each row's zero-based wave index, splitting on day boundaries into waves of roughly equal size."""
    day = unix_date(to_date(arrival_column))
    cutoff_days = df.select(day.alias("day")).approxQuantile(
        "day", [wave / num_waves for wave in range(1, num_waves)], 0.01
    )
    return sum(((day > cutoff_day).cast("int") for cutoff_day in cutoff_days), lit(0))


def _replay_waves(
    spark: SparkSession,
    scratch_folder: str,
    num_waves: int,
    job: Callable[[str], DataStreamWriter],
) -> None:
    root = SharedPath(spark, scratch_folder)
    input_path = root / "inbox"
    input_path.make_folder()
    writer = job(str(input_path)).trigger(availableNow=True)
    with default_settings(spark, STREAM_SETTINGS):
        for wave in range(num_waves):
            if (staged_path := root / f"waiting/wave={wave}").exists():
                staged_path.move_to(input_path / f"wave-{wave}")
                writer.start().awaitTermination()
