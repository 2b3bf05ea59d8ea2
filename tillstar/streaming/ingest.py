"""Streaming ingestion of order lines and workbooks."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from tillstar.concurrency import run_concurrently
from tillstar.quality.cleaning import filter_valid_rows, validate_rows, valid_lines
from tillstar.quality.free_form import with_recovered_cells
from tillstar.quality.screening import screen_workbooks
from tillstar.quality.validation import quarantined
from tillstar.schema import DEFAULT_SHEET, ROW_KEY_COLUMNS
from tillstar.sources.files import list_batch_files, read_file_stream
from tillstar.sources.publication import DraftVersion
from tillstar.sources.scratch import stored
from tillstar.streaming.sink import get_checkpoint_folder, publish_batches


def ingest_lines(
    raw: DataFrame, output_folder: str, free_form: bool = False
) -> DataStreamWriter:
    """Append valid rows to ``CleanLines`` and invalid rows, with their raw cells, to ``Quarantine``."""

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        validated_df = stored(batch_df)
        _append_all(
            draft,
            CleanLines=filter_valid_rows(validated_df),
            Quarantine=quarantined(validated_df),
        )

    df = with_recovered_cells(raw) if free_form else raw
    return publish_batches(
        validate_rows(df, [*ROW_KEY_COLUMNS, "received_at"], with_raw_cells=True),
        output_folder,
        write_batch,
    )


def ingest_workbooks(
    spark: SparkSession,
    upload_folder: str,
    output_folder: str,
    sheet_name: str = DEFAULT_SHEET,
    files_per_batch: int = 100_000,
    free_form: bool = False,
    null_values: Collection[str] = (),
) -> DataStreamWriter:
    """Ingest each uploaded workbook once: record it in ``Ledger`` and, if accepted, append to ``CleanLines``.

    Uploads must be atomic, so rename completed files into the folder. Do not move the checkpoint:
    the job reads it to find the empty files in each batch.
    """

    def write_batch(files: DataFrame, draft: DraftVersion) -> None:
        checkpoint = get_checkpoint_folder(output_folder)
        batch_files = list_batch_files(
            files.sparkSession, upload_folder, checkpoint, draft.notes["batch_id"]
        )
        screening = screen_workbooks(files, sheet_name, free_form, null_values)
        _append_all(
            draft, CleanLines=screening.lines, Ledger=screening.ledger_of(batch_files)
        )

    return publish_batches(
        read_file_stream(spark, upload_folder, files_per_batch),
        output_folder,
        write_batch,
    )


def drop_resent_lines(
    raw: DataFrame, output_folder: str, free_form: bool = False
) -> DataStreamWriter:
    """Deduplicate valid lines and append the first occurrence of each to ``DistinctLines``.

    A resent file repeats its lines on the same sheet rows, whereas an item sold twice occupies two rows.
    The deduplication key is therefore the values plus the row number, kept in state as a SHA-256 digest.
    """
    lines = valid_lines(
        with_recovered_cells(raw) if free_form else raw, keep=["source_row"]
    )
    digest = unhex(sha2(to_json(struct("*")), 256))
    deduplicated_df = (
        lines.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )

    def write_batch(new_lines: DataFrame, draft: DraftVersion) -> None:
        draft.append("DistinctLines", new_lines)

    return publish_batches(deduplicated_df, output_folder, write_batch)


def _append_all(draft: DraftVersion, **tables: DataFrame) -> None:
    run_concurrently(
        draft.spark, *(partial(draft.append, name, df) for name, df in tables.items())
    )
