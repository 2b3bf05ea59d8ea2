"""Repair jobs for a published star schema: reprocess quarantined rows and roll back bad files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillstar.functions.money import coalesce_zero, sum_money
from tillstar.operators.staging import union_all
from tillstar.plans.incremental import UPSERTED
from tillstar.plans.updating import (
    HISTORY,
    QUARANTINE,
    latest_lines,
    filter_by_orders,
    updating,
)
from tillstar.quality.cleaning import is_valid
from tillstar.quality.validation import clean_feed
from tillstar.schema import DELIVERY_COLUMNS, ROW_KEY_COLUMNS
from tillstar.sources.publication import Version
from tillstar.sources.scratch import stored

_ORDER_TOTAL_COLUMNS = ("order_id", *DELIVERY_COLUMNS, "revenue")


def recover_quarantine(spark: SparkSession, star_folder: str) -> Version:
    """Retry quarantined rows with inferred date and time formats, and load those that now pass validation.

    A recovered row is added to its original delivery, and its order resolves to the latest delivery. A row
    quarantined by a full load is added to that load's published lines. ``RetriedRows`` reports each row's
    ``outcome`` (current, superseded or quarantined) and its order's totals. The operation is idempotent.
    """
    with updating(spark, star_folder) as update:
        quarantine = update.draft.read(QUARANTINE)
        retried = clean_feed(
            quarantine.drop("failed_rule", "broken_rules"), free_form=True
        )
        delivery_exprs = {
            name: (
                when(col(UPSERTED), col(name))
                if UPSERTED in quarantine.columns
                else lit(None)
            )
            for name in DELIVERY_COLUMNS
        }
        recovered = stored(update.admit(retried.lines.withColumns(delivery_exprs)))
        order_partitions = update.locate(recovered.select("order_id").distinct())
        # An order is deleted from the fact table only when no history remains, so missing orders need no lookup.
        history = update.history_of(order_partitions, located=True)
        published = update.fact_of(
            stored(order_partitions.join(history, "order_id", "left_anti"))
        )
        lines = stored(latest_lines(union_all([history, published, recovered])))

        update.replace_orders(order_partitions, lines)
        update.record(recovered, published)
        update.replace(
            QUARANTINE,
            quarantine.join(
                retried.lines.select(*ROW_KEY_COLUMNS),
                list(ROW_KEY_COLUMNS),
                "left_anti",
            ),
        )
        totals = _order_totals(lines, "order_")
        is_current = col("order_file").eqNullSafe(delivery_exprs["source_file"])
        is_current &= col("order_received_at").eqNullSafe(delivery_exprs["received_at"])
        report = retried.judged.join(totals, "order_id", "left").select(
            *ROW_KEY_COLUMNS,
            when(~is_valid(), "quarantined")
            .when(is_current, "current")
            .otherwise("superseded")
            .alias("outcome"),
            "failed_rule",
            "order_date",
            "order_time",
            *[
                when(is_valid(), col(column)).alias(column)
                for column in ("order_lines", "order_revenue")
            ],
        )
        update.replace("RetriedRows", report)
    return update.draft


def withdraw_files(
    spark: SparkSession, star_folder: str, files: DataFrame | Collection[str]
) -> Version:
    """Roll back upserted files. ``files`` is a collection of names or a DataFrame with a ``source_file`` column.

    An order whose latest delivery is in one of the files reverts to its latest remaining delivery, or else to its
    originally published lines, and is deleted if it has neither. ``WithdrawnOrders`` lists these orders.
    Dimension rows are retained. The operation is idempotent, and upserting a file again restores it.
    """
    if not isinstance(files, DataFrame):
        files = spark.createDataFrame([(name,) for name in files], "source_file string")
    file_names = stored(files.select("source_file").distinct())
    with updating(spark, star_folder) as update:
        withdrawn = stored(
            update.history.join(file_names, "source_file", "left_semi").select(
                *_ORDER_TOTAL_COLUMNS
            )
        )
        remaining_history = update.history.join(file_names, "source_file", "left_anti")
        fallbacks = filter_by_orders(remaining_history, withdrawn)
        latest = latest_lines(
            withdrawn.unionByName(fallbacks.select(*_ORDER_TOTAL_COLUMNS))
        )
        withdrawn_totals = stored(
            _order_totals(
                latest.join(file_names, "source_file", "left_semi"), "withdrawn_"
            )
        )
        restored_ids = stored(
            fallbacks.select("order_id")
            .distinct()
            .join(withdrawn_totals, "order_id", "left_semi")
        )
        restored_lines = stored(
            latest_lines(fallbacks.join(restored_ids, "order_id", "left_semi"))
        )

        update.replace_orders(update.locate(withdrawn_totals), restored_lines)
        update.replace(HISTORY, remaining_history.to(update.history.schema))
        line_count = col("restored_lines")
        file = col("restored_file")
        outcome = (
            when(line_count.isNull(), "removed")
            .when(file.isNull(), "published")
            .otherwise("earlier_delivery")
        )
        report = withdrawn_totals.join(
            _order_totals(restored_lines, "restored_"), "order_id", "left"
        ).select(
            "order_id",
            outcome.alias("outcome"),
            "withdrawn_file",
            "withdrawn_lines",
            "withdrawn_revenue",
            file,
            coalesce(line_count, lit(0)).alias("lines"),
            coalesce_zero("restored_revenue").alias("revenue"),
        )
        update.replace("WithdrawnOrders", report)
    return update.draft


def _order_totals(lines: DataFrame, prefix: str) -> DataFrame:
    """Return prefixed ``received_at``, ``file``, ``lines`` and ``revenue`` per order. Assumes one delivery each."""
    totals = lines.groupBy("order_id", *DELIVERY_COLUMNS).agg(
        count("*"), sum_money("revenue")
    )
    return totals.toDF(
        "order_id",
        *(prefix + name for name in ("received_at", "file", "lines", "revenue")),
    )
