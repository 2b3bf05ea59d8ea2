"""Building blocks for updating a published star schema. Each update is committed atomically.

Three auxiliary tables make updates idempotent and reversible:

- ``OrderHistory``: every valid upserted line, plus the originally published lines of
  those orders, whose delivery columns are null.
- ``Quarantine``: the deduplicated invalid rows from all loads so far.
- ``CityRegions``: the most recent city-to-region mapping passed to a load.

Order conflicts are resolved on key columns only. Full rows are then filtered against the materialized keys, so
rows of unaffected orders are not shuffled even when the key set is too large to broadcast.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillstar.concurrency import run_concurrently
from tillstar.errors import PublicationError, ValidationError
from tillstar.model.build import count_members, members_at_level
from tillstar.model.dimensions import (
    PRODUCT,
    STORE,
    Dimension,
    attach_surrogate_keys,
    location_dimension,
    merge_dates,
)
from tillstar.model.star import DATE_TABLE, FACT_TABLE, LOCATION_TABLE, Star
from tillstar.operators.sifting import rows_off_list, rows_on_list
from tillstar.operators.staging import union_all
from tillstar.plans.publish import fact_partition
from tillstar.quality.deliveries import superseded_deliveries
from tillstar.schema import DELIVERY_COLUMNS
from tillstar.sources.publication import DraftVersion, Publication
from tillstar.sources.scratch import stored

HISTORY = "OrderHistory"
QUARANTINE = "Quarantine"
CITY_MAP = "CityRegions"

_DELIVERY_COLUMNS = "received_at timestamp_ntz, source_file string"


def merge_members(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    members: DataFrame | None = None,
) -> list[DataFrame]:
    """Merge new stores and products into their dimensions, flagged by ``is_new``. Existing IDs are preserved.

    Pass the result of :func:`count_members` as ``members`` to avoid scanning ``lines``.
    """

    def merge(dimension: Dimension, existing: DataFrame) -> DataFrame:
        return stored(
            dimension.merge(
                existing,
                lines if members is None else members_at_level(members, dimension.name),
            )
        )

    return run_concurrently(
        lines.sparkSession,
        partial(merge, STORE, stores),
        partial(merge, PRODUCT, products),
    )


def filter_by_deliveries(
    lines: DataFrame, deliveries: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join or anti-join lines to ``deliveries`` on order and delivery. The delivery match is null-safe."""
    delivery = struct(*DELIVERY_COLUMNS).alias("delivery")
    keys = deliveries.select("order_id", delivery)
    join_fn = {"left_semi": rows_on_list, "left_anti": rows_off_list}[how]
    return join_fn(lines.select("*", delivery), keys, ["order_id", "delivery"]).select(
        *lines.columns
    )


def filter_by_orders(
    lines: DataFrame, orders: DataFrame, located: bool = False
) -> DataFrame:
    """Materialize the lines of the given orders. New order IDs are dropped first, so they never join to full rows.

    That costs a scan of the order IDs. Set ``located`` to skip it if ``orders`` is a materialized list
    of orders already found in the fact table.
    """
    if not located:
        existing_ids, requested_ids = (
            df.select("order_id").distinct() for df in (lines, orders)
        )
        orders = stored(existing_ids.join(requested_ids, "order_id", "left_semi"))
    return stored(rows_on_list(lines, orders, ["order_id"]))


def latest_lines(history: DataFrame) -> DataFrame:
    """Return the lines of each order's latest delivery, or its originally published lines if it has none."""
    return filter_by_deliveries(
        history, stored(superseded_deliveries(history)), "left_anti"
    )


class StarUpdate:
    """A pending update to a Parquet star schema. Writes are deferred until the :func:`updating` block exits."""

    def __init__(self, draft: DraftVersion):
        self.draft = draft
        self.star = Star.from_version(draft)
        if not draft.tables[FACT_TABLE].partitioned:
            raise PublicationError(
                f"The fact in {draft.root} is not stored by month; publish the star as Parquet"
            )
        empty_history = union_all(
            [
                self.star.fact.limit(0),
                draft.spark.createDataFrame([], _DELIVERY_COLUMNS).limit(0),
            ]
        )
        self.history = draft.read(HISTORY) if HISTORY in draft.tables else empty_history
        self._writes = []

    def replace(self, name: str, df: DataFrame) -> None:
        """Queue a full overwrite of a dimension or auxiliary table with ``df``."""
        self._writes.append(partial(self.draft.replace, name, df))

    def admit(
        self, lines: DataFrame, city_regions: DataFrame | None = None
    ) -> DataFrame:
        """Merge new members from cleaned lines into every dimension and return the lines in the history schema.

        New cities are looked up in ``city_regions``, which defaults to the stored city mapping.
        """
        self._require_compatible(lines)
        members = count_members(lines)
        merged = merge_members(lines, self.star.stores, self.star.products, members)
        stores, products = (df.drop("is_new") for df in merged)
        self.replace(STORE.table, stores)
        self.replace(PRODUCT.table, products)
        self.replace(
            DATE_TABLE, merge_dates(self.star.dates, members_at_level(members, "date"))
        )
        if city_regions is not None:
            self.replace(CITY_MAP, city_regions)
        if (
            city_map := (
                self._stored_city_map() if city_regions is None else city_regions
            )
        ) is not None:
            self.replace(LOCATION_TABLE, location_dimension(stores, city_map))
        return attach_surrogate_keys(lines, stores, products).to(self.history.schema)

    def late_orders(self, lines: DataFrame) -> DataFrame:
        """Return the ``order_id`` and ``month`` of each line that belongs to an existing partition."""
        order_partitions = lines.select("order_id", fact_partition().alias("month"))
        return order_partitions.filter(
            col("month").isin(list(self.draft.tables[FACT_TABLE].folders))
        )

    def locate(self, orders: DataFrame) -> DataFrame:
        """Find the fact partitions of the distinct ``orders``: one materialized row per ``order_id`` and ``month``."""
        order_partitions = self.star.fact.select(
            "order_id", fact_partition().alias("month")
        ).distinct()
        return stored(
            order_partitions.join(orders.select("order_id"), "order_id", "left_semi")
        )

    def fact_of(self, order_partitions: DataFrame) -> DataFrame:
        """Materialize the fact lines of the orders found by :meth:`locate`, reading only their partitions."""
        months = _collect_distinct_months(order_partitions)
        if not months:
            return self.star.fact.limit(0)
        return filter_by_orders(
            self.draft.read(FACT_TABLE, months), order_partitions, located=True
        )

    def replace_orders(
        self, old_orders: DataFrame, lines: DataFrame, late: DataFrame | None = None
    ) -> DataFrame:
        """Replace the orders found by :meth:`locate` with ``lines`` and return the removed lines.

        Only affected partitions are rewritten. Pass :meth:`late_orders` output as ``late`` if already materialized.
        """
        months = _collect_distinct_months(
            old_orders, self.late_orders(lines) if late is None else late
        )
        existing = self.draft.read(FACT_TABLE, months)
        added = lines.select(*existing.columns)
        unchanged = rows_off_list(existing, old_orders, ["order_id"])
        self._writes.append(
            partial(
                self.draft.replace_partitions,
                FACT_TABLE,
                added,
                fact_partition(),
                months,
                unchanged,
            )
        )
        return rows_on_list(existing, old_orders, ["order_id"])

    def history_of(self, orders: DataFrame, located: bool = False) -> DataFrame:
        """Return the materialized history of the given orders. See :func:`filter_by_orders` for ``located``."""
        if HISTORY not in self.draft.tables:
            return self.history
        return filter_by_orders(self.history, orders, located)

    def record(self, *lines: DataFrame) -> None:
        """Queue an append of the given lines to the history table."""
        self._writes.append(
            partial(
                self.draft.append, HISTORY, union_all(lines).to(self.history.schema)
            )
        )

    def write(self) -> None:
        run_concurrently(self.draft.spark, *self._writes)

    def _stored_city_map(self) -> DataFrame | None:
        if CITY_MAP in self.draft.tables:
            return self.draft.read(CITY_MAP)
        return (
            None
            if self.star.locations is None
            else self.star.locations.dropna("all", subset=["province", "region"])
        )

    def _require_compatible(self, lines: DataFrame) -> None:
        if missing := [
            column for column in DELIVERY_COLUMNS if column not in lines.columns
        ]:
            raise ValidationError(
                f"Deliveries cannot be put in order without {', '.join(missing)}"
            )
        feed_type, fact_type = (
            df.schema["order_id"].dataType.simpleString()
            for df in (lines, self.star.fact)
        )
        if feed_type != fact_type:
            raise ValidationError(
                f"The feed's order ids are of type {feed_type}, but the star's are {fact_type}"
            )


def _collect_distinct_months(*order_partitions: DataFrame) -> list[str]:
    return [
        row.month
        for row in union_all(order_partitions).select("month").distinct().collect()
    ]


@contextmanager
def updating(spark: SparkSession, star_folder: str) -> Iterator[StarUpdate]:
    """Yield a :class:`StarUpdate`, then run its queued writes concurrently and commit, unless the block raises."""
    with Publication(spark, star_folder).update() as draft:
        update = StarUpdate(draft)
        yield update
        update.write()
