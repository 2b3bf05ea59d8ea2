"""The star schema model: a fact table, its dimensions and the active report filters."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, lit, month, quarter, weekday, year

from tillstar.errors import UnknownNameError
from tillstar.functions import calendar
from tillstar.model.dimensions import PRODUCT, STORE, resolve_cities
from tillstar.session import enable_skew_join_optimization
from tillstar.sources.publication import Version
from tillstar.sources.tables import read_table

FACT_TABLE = "FactSales"
DATE_TABLE = "DimDate"
LOCATION_TABLE = "DimLocation"

# Maps each table field of ``Star`` to its published table name.
TABLE_NAMES = {
    "fact": FACT_TABLE,
    "stores": STORE.table,
    "products": PRODUCT.table,
    "dates": DATE_TABLE,
    "locations": LOCATION_TABLE,
}

# Attributes derived directly from the order date, so they are available even for dates missing from DimDate.
DATE_ATTRIBUTES: Mapping[str, Callable[[Column], Column]] = {
    "sales_year": lambda date: year(date).cast("bigint"),
    "sales_quarter": lambda date: quarter(date).cast("bigint"),
    "month_number": lambda date: month(date).cast("bigint"),
    "day_number": lambda date: dayofmonth(date).cast("bigint"),
    "month_index": calendar.month_index,
    "weekday_number": weekday,
    "is_weekend": calendar.is_weekend,
}


class DateLabel(NamedTuple):
    """A display label derived from a numeric date attribute."""

    number: str
    name_of: Callable[[Column], Column]


DATE_LABELS = {
    "sales_month": DateLabel("month_index", calendar.month_label),
    "weekday": DateLabel("weekday_number", calendar.weekday_name),
}


@dataclass(frozen=True)
class Between:
    """A range filter. Both bounds are inclusive, and ``None`` means unbounded."""

    low: Any = None
    high: Any = None


Filters = Mapping[str, Between | Collection | Any]


@dataclass(frozen=True)
class Star:
    """The reporting star schema. Every dimension has one row per key; ``locations`` is optional."""

    fact: DataFrame
    stores: DataFrame
    products: DataFrame
    dates: DataFrame
    locations: DataFrame | None = None
    filters: Filters = field(default_factory=dict)

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Create a star schema from tables keyed by published name."""
        return cls(
            **{
                field_name: tables[name]
                for field_name, name in TABLE_NAMES.items()
                if name in tables
            }
        )

    @classmethod
    def from_version(cls, version: Version) -> "Star":
        """Read the star schema from a published version."""
        table_names = [
            name
            for field_name, name in TABLE_NAMES.items()
            if field_name != "locations" or name in version.tables
        ]
        return cls.from_tables({name: version.read(name) for name in table_names})

    def tables(self) -> dict[str, DataFrame]:
        """Return the unfiltered tables keyed by published name."""
        return {
            name: getattr(self, field_name)
            for field_name, name in TABLE_NAMES.items()
            if getattr(self, field_name) is not None
        }

    def create_views(self) -> None:
        """Register the tables as temporary views for ``spark.sql`` under their published names."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def located(self, city_regions: DataFrame) -> "Star":
        """Return a copy with provinces and regions resolved from the city mapping."""
        return replace(self, locations=resolve_cities(city_regions).drop("status"))

    def sliced(self, **filters: Between | Collection | Any) -> "Star":
        """Return a copy with slicer filters added. Each attribute takes a value, a list of values or a :class:`Between`.

        An empty list matches no rows. A new filter on an attribute replaces the existing one, and
        ``None`` removes it.
        """
        merged_filters = {**self.filters, **filters}
        return replace(
            self,
            filters={
                name: criterion
                for name, criterion in merged_filters.items()
                if criterion is not None
            },
        )

    def with_attributes(self, **attributes: Column) -> "Star":
        """Return a copy with additional attributes derived from the fact table's own columns."""
        return replace(self, fact=self.fact.withColumns(attributes))

    def lines(self, *attributes: str) -> DataFrame:
        """Return the filtered fact rows with the given attributes, null where a dimension has no matching key.

        Only the required dimensions are joined, because Spark does not eliminate unused joins.
        """
        enable_skew_join_optimization(self.fact.sparkSession)
        lines, required_columns = self.fact, list(
            dict.fromkeys([*attributes, *self.filters])
        )
        stores = self.stores
        if set(required_columns) & set(self.store_attributes) - set(stores.columns):
            stores = stores.join(self.locations, "city", "left")
        for join_key, dimension in (
            ("store_id", stores),
            ("product_id", self.products),
            ("order_date", self.dates),
        ):
            if lookup_columns := [
                name
                for name in required_columns
                if name in dimension.columns and name not in lines.columns
            ]:
                lines = lines.join(
                    dimension.select(join_key, *lookup_columns), join_key, "left"
                )
        for name in required_columns:
            if name not in lines.columns:
                lines = lines.withColumn(name, _derive_attribute(name))
        for name, criterion in self.filters.items():
            lines = lines.filter(_filter_condition(col(name), criterion))
        return lines.select(*dict.fromkeys([*self.fact.columns, *attributes]))

    @property
    def store_attributes(self) -> list[str]:
        """The attributes that require a join through the store dimension."""
        columns = [
            *self.stores.columns,
            *(() if self.locations is None else self.locations.columns),
        ]
        return [
            name for name in dict.fromkeys(columns) if name not in self.fact.columns
        ]

    def per_store(
        self, attributes: Sequence[str], aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate the filtered fact rows by ``store_id`` and the given attributes.

        The store dimension grows with the retail chain, and lines can be heavily skewed toward one store.
        Stores are therefore joined after aggregation, to avoid shuffling individual lines for the join.
        """
        store_columns = {"store_id", *self.store_attributes}
        non_store_attributes = [
            name for name in dict.fromkeys(attributes) if name not in store_columns
        ]
        totals = (
            self.lines(*non_store_attributes)
            .groupBy("store_id", *non_store_attributes)
            .agg(*aggregates)
        )
        return replace(self, fact=totals, filters={}).lines(*attributes)


def _derive_attribute(attribute: str) -> Column:
    if attribute == "time_band":
        return calendar.time_band(col("order_hour"))
    if attribute in DATE_LABELS:
        return DATE_LABELS[attribute].name_of(
            _derive_attribute(DATE_LABELS[attribute].number)
        )
    if attribute in DATE_ATTRIBUTES:
        return DATE_ATTRIBUTES[attribute](col("order_date"))
    raise UnknownNameError(f"The star has no attribute {attribute!r}")


def _filter_condition(column: Column, criterion: Between | Collection | Any) -> Column:
    if isinstance(criterion, Between):
        meets_lower_bound = (
            lit(True) if criterion.low is None else column >= criterion.low
        )
        return (
            meets_lower_bound
            if criterion.high is None
            else meets_lower_bound & (column <= criterion.high)
        )
    if isinstance(criterion, str) or not isinstance(criterion, Collection):
        return column == criterion
    return column.isin(list(criterion))


def read_star(spark: SparkSession, data_dir: str, with_locations: bool = False) -> Star:
    """Read the star schema from the Parquet tables in ``data_dir``."""
    star = Star(
        *(
            read_table(spark, data_dir, name)
            for name in ("fact_sales", "dim_store", "dim_product", "dim_date")
        )
    )
    return (
        star.located(read_table(spark, data_dir, "city_regions"))
        if with_locations
        else star
    )
