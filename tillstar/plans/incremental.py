"""Incremental loads of new, late-arriving and corrected orders into a published star schema.

A correction resends the whole order, so an order's latest delivery replaces all of its
earlier lines, which makes loads idempotent. The fact table does not record when
a line was delivered, so separate feeds must be applied in arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillstar.functions.money import coalesce_zero, sum_money
from tillstar.model.dimensions import PRODUCT, STORE
from tillstar.model.star import FACT_TABLE
from tillstar.model.tallying import LEVEL, aggregate_measures
from tillstar.operators.joins import require_unique_keys, full_outer_join_all
from tillstar.operators.staging import union_all
from tillstar.plans.publish import fact_partition
from tillstar.plans.updating import (
    QUARANTINE,
    latest_lines,
    merge_members,
    filter_by_deliveries,
    updating,
)
from tillstar.quality.cells import cell_text
from tillstar.quality.cleaning import valid_lines
from tillstar.quality.deliveries import latest_deliveries
from tillstar.quality.validation import CleanedFeed, clean_feed
from tillstar.schema import DELIVERY_COLUMNS, ROW_KEY_COLUMNS
from tillstar.sources.publication import Publication, Version
from tillstar.sources.scratch import stored

DAILY_MEASURES = ("lines", "orders", "units", "revenue", "profit")
# Quarantine flag column: true if the row came from an upsert, so its delivery replaces the existing order.
UPSERTED = "upserted"


def publish_merged_dimensions(
    lines: DataFrame, stores: DataFrame, products: DataFrame, output_folder: str
) -> Version:
    """Merge new members into both dimensions and publish them. Raises on duplicate surrogate or natural keys."""
    stores, products = merge_members(lines, stores, products)
    require_unique_keys(STORE.unique_keys(stores) | PRODUCT.unique_keys(products))
    return Publication(lines.sparkSession, output_folder).publish(
        {STORE.table: stores, PRODUCT.table: products}
    )


def upsert_orders(
    raw_feed: DataFrame,
    star_folder: str,
    *,
    free_form: bool = False,
    city_regions: DataFrame | None = None,
) -> Version:
    """Upsert a feed's valid rows into a Parquet star schema, rewriting only the affected month partitions.

    The fact table and all dimensions are committed in one version. Its ``OrderChanges`` table marks each
    incoming order as ``inserted`` or ``replaced``, and ``LateOrders`` does the same for orders
    with a line in an existing partition. The feed's invalid rows are merged into ``Quarantine``.
    ``free_form`` also accepts dates and times whose format has to be inferred.
    ``city_regions`` replaces the stored city-to-region mapping.
    """
    with updating(raw_feed.sparkSession, star_folder) as update:
        feed = clean_feed(raw_feed, free_form)
        incoming = stored(update.admit(feed.lines, city_regions))
        order_ids = stored(incoming.select("order_id").distinct())
        latest = latest_lines(incoming)
        late_orders = stored(update.late_orders(latest))
        replaced = stored(
            update.replace_orders(update.locate(order_ids), latest, late_orders)
        )

        recorded = (
            update.history_of(order_ids)
            .select("order_id", *DELIVERY_COLUMNS)
            .distinct()
        )
        update.record(
            filter_by_deliveries(incoming, recorded, "left_anti"),
            replaced.join(recorded, "order_id", "left_anti"),
        )
        update.replace("OrderChanges", _order_changes(order_ids, replaced))
        update.replace(
            "LateOrders",
            _order_changes(late_orders.select("order_id").distinct(), replaced),
        )
        update.replace(QUARANTINE, _merge_quarantine(update.draft, feed))
        update.draft.notes.update(feed.counts)
    return update.draft


def lines_with_origin(version: Version) -> DataFrame:
    """Return the fact table after :func:`upsert_orders`, with each line's ``origin``: kept, replaced or inserted.

    Partitions created by the upsert have no ``kept`` lines, so they are joined only to the replaced orders.
    Existing partitions are joined only to the late-arriving orders.
    """
    previous = Publication(version.spark, version.root).version(version.number - 1)
    existing_months = set(previous.require(FACT_TABLE).folders)
    changes = version.read("OrderChanges")
    old_partitions = version.read(FACT_TABLE, existing_months)
    new_partitions = version.read(
        FACT_TABLE, set(version.require(FACT_TABLE).folders) - existing_months
    )
    late = version.read("LateOrders")
    replaced = stored(changes.filter(col("origin") == "replaced"))
    return union_all(
        lines.join(overrides, "order_id", "left").fillna({"origin": default})
        for lines, overrides, default in (
            (old_partitions, late, "kept"),
            (new_partitions, replaced, "inserted"),
        )
    )


def _order_changes(orders: DataFrame, replaced_lines: DataFrame) -> DataFrame:
    replaced_orders = replaced_lines.select(
        "order_id", lit("replaced").alias("origin")
    ).distinct()
    return (
        orders.select("order_id")
        .join(replaced_orders, "order_id", "left")
        .fillna({"origin": "inserted"})
    )


def _merge_quarantine(version: Version, feed: CleanedFeed) -> DataFrame:
    """Union the feed's invalid rows with the existing quarantine, dropping old rows it resends, fixed or not."""
    dfs = [feed.quarantine.withColumn(UPSERTED, lit(True))]
    if QUARANTINE in version.tables:
        dfs.append(
            version.read(QUARANTINE).join(
                feed.judged.select(*ROW_KEY_COLUMNS), list(ROW_KEY_COLUMNS), "left_anti"
            )
        )
    # A column's type can differ between feeds, so fall back to string as the common type.
    dtypes = dict(dfs[0].dtypes)
    mismatched_columns = [
        name for name, dtype in dfs[-1].dtypes if dtypes.get(name, dtype) != dtype
    ]
    return union_all(
        df.withColumns(
            {
                name: cell_text(df[name], df.schema[name].dataType)
                for name in mismatched_columns
            }
        )
        for df in dfs
    )


def compare_versions(before: Version, after: Version) -> DataFrame:
    """Return the months whose line count or revenue differs between two versions of a star schema.

    Partitions whose folders are shared by both versions are skipped.
    """

    def aggregate_changed_months(
        version: Version, other: Version, suffix: str
    ) -> DataFrame:
        partitions = version.require(FACT_TABLE).folders
        other_folders = set(other.folders(FACT_TABLE))
        changed = [
            month
            for month in partitions
            if not other_folders.issuperset(version.folders(FACT_TABLE, [month]))
        ]
        by_month = version.read(FACT_TABLE, changed).groupBy(
            fact_partition().alias("sales_month")
        )
        return by_month.agg(
            count("*").alias(f"lines_{suffix}"),
            sum_money("revenue").alias(f"revenue_{suffix}"),
        )

    return (
        full_outer_join_all(
            [
                aggregate_changed_months(before, after, "before"),
                aggregate_changed_months(after, before, "after"),
            ],
            ["sales_month"],
        )
        .select(
            "sales_month",
            *[
                coalesce(column, lit(0)).alias(column)
                for column in ("lines_before", "lines_after")
            ],
            *[
                coalesce_zero(column).alias(column)
                for column in ("revenue_before", "revenue_after")
            ],
        )
        .filter("lines_before != lines_after OR revenue_before != revenue_after")
    )


def create_daily_summary(fact: DataFrame, summary_folder: str) -> Version:
    """Aggregate the fact table by date and publish the result as ``DailySales``."""
    with Publication(fact.sparkSession, summary_folder).update(
        from_scratch=True
    ) as draft:
        draft.upsert("DailySales", _daily_totals(fact), ["order_date"])
    return draft


def update_daily_summary(
    fact: DataFrame, raw_feed: DataFrame, summary_folder: str
) -> Version:
    """Apply a feed's valid rows to ``DailySales``, writing only the dates with added or removed lines.

    ``fact`` must be the fact table from before this feed is upserted, since only that version has the
    dates of the replaced lines. The affected dates are listed in ``TouchedDates``.
    """
    columns = ["order_id", "order_date", "quantity", "revenue", "profit"]
    with Publication(fact.sparkSession, summary_folder).update() as draft:
        draft.require("DailySales")
        lines = stored(
            valid_lines(raw_feed, keep=DELIVERY_COLUMNS).select(
                *DELIVERY_COLUMNS, *columns
            )
        )
        deliveries = stored(latest_deliveries(lines))
        incoming = lines.join(deliveries, deliveries.columns, "left_semi").select(
            *columns
        )
        removed = fact.join(deliveries, "order_id", "left_semi")
        draft.replace(
            "TouchedDates",
            removed.select("order_date")
            .union(incoming.select("order_date"))
            .distinct(),
        )
        affected_dates = draft.read("TouchedDates")
        # Literal date bounds allow predicate pushdown, so the scan can skip the rest of the fact table.
        min_date, max_date = affected_dates.agg(
            F.min("order_date"), F.max("order_date")
        ).first()
        unchanged = (
            fact.filter(col("order_date").between(lit(min_date), lit(max_date)))
            .join(affected_dates, "order_date", "left_semi")
            .join(deliveries, "order_id", "left_anti")
        )
        totals = _daily_totals(
            unchanged.select(*columns).unionByName(incoming), also=affected_dates
        )
        draft.upsert("DailySales", totals, ["order_date"], delete_if=col("lines") == 0)
    return draft


def _daily_totals(lines: DataFrame, also: DataFrame | None = None) -> DataFrame:
    return aggregate_measures(
        lines, DAILY_MEASURES, {"day": ["order_date"]}, also
    ).drop(LEVEL)
