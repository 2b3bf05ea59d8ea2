"""Write each micro-batch to multiple tables with exactly-once semantics."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, width_bucket
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, NumericType

from tillstar.errors import PublicationError
from tillstar.operators.joins import join_null_safe
from tillstar.sources.publication import DraftVersion, Publication
from tillstar.sources.scratch import scratch_scope

BatchWriter = Callable[[DataFrame, DraftVersion], object]

_NUM_KEY_RANGES = 64


def publish_batches(
    stream: DataFrame, output_folder: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Publish the output of ``write_batch`` as one version per micro-batch.

    Each version records its batch ID, so a batch that Spark replays after a restart is skipped.
    The checkpoint is stored alongside the tables because neither is valid without the other.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        publication = Publication(spark, output_folder)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        latest_metadata = publication.latest().notes
        if latest_metadata.get("query_id", query_id) != query_id:
            raise PublicationError(
                f"The checkpoint of {output_folder} was reset; going on would load its rows twice"
            )
        if batch_id <= latest_metadata.get("batch_id", -1):
            # Upstream stateful operators only commit their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), publication.update() as draft:
            draft.notes.update(query_id=query_id, batch_id=batch_id)
            write_batch(batch_df, draft)

    return stream.writeStream.option(
        "checkpointLocation", get_checkpoint_folder(output_folder)
    ).foreachBatch(publish_batch)


def get_checkpoint_folder(output_folder: str) -> str:
    """Return the checkpoint location of the stream that publishes to ``output_folder``."""
    return f"{output_folder}/_checkpoint"


def upsert_from_details(
    draft: DraftVersion,
    table_name: str,
    keys: Sequence[str],
    details_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally update a table of non-additive aggregates and return the upserted rows.

    The batch's pre-aggregated ``details_df`` is stored with :func:`append_details`. Only the affected
    keys are re-aggregated and upserted. The first key column must not be null.
    """
    appended_df, matching_history_df = append_details(
        draft, table_name, keys, details_df
    )
    return draft.upsert(
        table_name, aggregate(matching_history_df.unionByName(appended_df)), keys
    )


def append_details(
    draft: DraftVersion, table_name: str, keys: Sequence[str], details_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to ``<table_name>Details`` and return its rows as stored, plus earlier rows with matching keys.

    Rows are sorted by the first key within each partition, so history reads can skip data outside the batch's key ranges.
    """
    details_table = f"{table_name}Details"
    history_df = draft.read(details_table) if details_table in draft.tables else None
    appended_df = draft.append(details_table, details_df.sortWithinPartitions(keys[0]))
    if history_df is None:
        return appended_df, appended_df.limit(0)
    return appended_df, join_null_safe(
        history_df.filter(_build_key_range_filter(appended_df, keys[0])),
        appended_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of simple ranges covering every ``key`` value. Predicate pushdown lets the scan skip the gaps."""
    key_type = df.schema[key].dataType
    key_column = col(key)
    numeric_key = (
        unix_date(key_column)
        if isinstance(key_type, DateType)
        else key_column if isinstance(key_type, NumericType) else lit(0)
    )
    min_key, max_key = (
        df.agg(agg_func(numeric_key.cast("double"))).scalar()
        for agg_func in (F.min, F.max)
    )
    bucketed_df = df.withColumn(
        "_band",
        width_bucket(numeric_key.cast("double"), min_key, max_key, _NUM_KEY_RANGES),
    )
    key_ranges = bucketed_df.groupBy("_band").agg(F.min(key), F.max(key)).collect()
    return reduce(
        operator.or_,
        (key_column.between(lower, upper) for _, lower, upper in key_ranges),
        lit(False),
    )
