"""Incrementally maintained summary tables that handle late, duplicate and out-of-order lines."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.money import sum_money, sum_totals
from tillstar.model.measures import ORDER_BIT, with_ratios
from tillstar.model.star import Star
from tillstar.model.tallying import ORDER_BLOCK, order_bitmap_columns
from tillstar.operators.joins import join_null_safe
from tillstar.operators.staging import union_all
from tillstar.quality.cleaning import RULES, validate_rows, rule_name_at, valid_lines
from tillstar.quality.free_form import with_recovered_cells
from tillstar.schema import DELIVERY_COLUMNS
from tillstar.sources.publication import DraftVersion
from tillstar.streaming.sink import append_details, publish_batches, upsert_from_details

log = logging.getLogger(__name__)


def hourly_store_sales(
    raw: DataFrame,
    output_folder: str,
    late_after_hours: int = 48,
    free_form: bool = False,
) -> DataStreamWriter:
    """Maintain ``HourlySales`` per store and order hour, including a count of late-arriving lines."""
    keys = ["store", "city", "order_date", "order_hour"]
    ordered_at = concat_ws(" ", "order_date", "order_time").cast("timestamp_ntz")
    is_late = col("received_at") - ordered_at > make_dt_interval(
        hours=lit(late_after_hours)
    )
    totals = (
        valid_lines(
            with_recovered_cells(raw) if free_form else raw, keep=["received_at"]
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money("profit").alias("profit"),
            count_if(is_late).alias("late_lines"),
        )
    )

    def write_batch(updates_df: DataFrame, draft: DraftVersion) -> None:
        draft.upsert("HourlySales", updates_df, keys)

    return publish_batches(totals, output_folder, write_batch).outputMode("update")


def latest_orders(
    raw: DataFrame, output_folder: str, free_form: bool = False
) -> DataStreamWriter:
    """Maintain one row per order in ``Orders`` with its latest delivery's totals, regardless of processing order."""

    def summarize(details: DataFrame) -> DataFrame:
        deliveries = details.groupBy("order_id", *DELIVERY_COLUMNS).agg(
            F.min("order_date").alias("order_date"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            sum_totals("revenue").alias("revenue"),
        )
        delivery_struct = struct(
            *DELIVERY_COLUMNS, "order_date", "lines", "units", "revenue"
        )
        return (
            deliveries.groupBy("order_id")
            .agg(
                F.max(delivery_struct).alias("latest"),
                count_distinct("source_file").alias("deliveries"),
            )
            .select("order_id", "latest.*", "deliveries")
            .drop("received_at")
        )

    def write_batch(lines: DataFrame, draft: DraftVersion) -> None:
        details = lines.groupBy("order_id", *DELIVERY_COLUMNS).agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        upsert_from_details(draft, "Orders", ["order_id"], details, summarize)

    df = with_recovered_cells(raw) if free_form else raw
    return publish_batches(
        valid_lines(df, keep=DELIVERY_COLUMNS), output_folder, write_batch
    )


def feed_health(
    raw: DataFrame,
    output_folder: str,
    alert_above_percent: int = 5,
    free_form: bool = False,
) -> DataStreamWriter:
    """Keep ``FeedHealth`` per hour of arrival, with an ``alert`` where too many rows are invalid."""
    keys = ["received_date", "received_hour"]

    def summarize(details: DataFrame) -> DataFrame:
        total = F.sum("row_count")
        invalid = F.sum("invalid_rows")
        failures = array(*[F.sum(rule) for rule in RULES])
        worst_rule = rule_name_at(array_position(failures, array_max(failures)))
        return details.groupBy(*keys).agg(
            count_distinct("source_file").alias("files"),
            total.alias("row_count"),
            invalid.alias("invalid_rows"),
            (invalid / total).alias("invalid_share"),
            (invalid * 100 > total * alert_above_percent).alias("alert"),
            when(invalid > 0, worst_rule).alias("worst_rule"),
        )

    def write_batch(validated_df: DataFrame, draft: DraftVersion) -> None:
        details = validated_df.groupBy(
            col("received_at").cast("date").alias("received_date"),
            hour("received_at").cast("bigint").alias("received_hour"),
            "source_file",
        ).agg(
            count("*").alias("row_count"),
            count("failed_rule").alias("invalid_rows"),
            *[count_if(col(rule).isNull()).alias(rule) for rule in RULES],
        )
        if (
            alert_count := upsert_from_details(
                draft, "FeedHealth", keys, details, summarize
            )
            .filter("alert")
            .count()
        ):
            log.warning(
                "Too many rows are invalid in %d hours; see FeedHealth in %s",
                alert_count,
                output_folder,
            )

    df = with_recovered_cells(raw) if free_form else raw
    return publish_batches(
        validate_rows(df, keep=DELIVERY_COLUMNS), output_folder, write_batch
    )


def region_cards(fact: DataFrame, star: Star, output_folder: str) -> DataStreamWriter:
    """Maintain monthly ``RegionCards`` from a stream of fact lines joined to the dimensions of ``star``."""
    keys = ["sales_month", "region"]
    sums = [
        *[sum_totals(amount).alias(amount) for amount in ("revenue", "profit")],
        F.sum("units").alias("units"),
    ]

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        batch_star = replace(star, fact=batch_df).with_attributes(
            **order_bitmap_columns(batch_df)
        )
        amounts = [sum_money(amount).alias(amount) for amount in ("revenue", "profit")]
        bitmap = bit_or(ORDER_BIT).alias(ORDER_BIT)
        per_store = batch_star.per_store(
            [*keys, ORDER_BLOCK], [*amounts, F.sum("quantity").alias("units"), bitmap]
        )
        details = per_store.groupBy(ORDER_BLOCK, *keys).agg(*sums, bitmap)
        new_df, previous_df = append_details(
            draft, "RegionCards", [ORDER_BLOCK, *keys], details
        )

        # Increment each card by the batch's totals, counting only orders not seen in an earlier batch.
        seen_df = previous_df.groupBy(ORDER_BLOCK, *keys).agg(
            bit_or(ORDER_BIT).alias("seen")
        )
        new_order_bits = col(ORDER_BIT).bitwiseAND(
            bitwise_not(coalesce("seen", lit(0)))
        )
        deltas = join_null_safe(new_df, seen_df, [ORDER_BLOCK, *keys]).withColumn(
            "orders", bit_count(new_order_bits)
        )
        if "RegionCards" in draft.tables:
            affected_df = join_null_safe(
                draft.read("RegionCards"),
                new_df.select(*keys).distinct(),
                keys,
                "left_semi",
            )
            deltas = union_all([deltas, affected_df])
        cards = deltas.groupBy("region", "sales_month").agg(
            *sums, F.sum("orders").alias("orders")
        )
        draft.upsert("RegionCards", with_ratios(cards, ["aov", "margin"]), keys)

    return publish_batches(fact, output_folder, write_batch)
