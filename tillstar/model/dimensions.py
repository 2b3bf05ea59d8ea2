"""Store, product, date and location dimensions, and their surrogate keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substr, when

from tillstar.functions.calendar import calendar_parts, is_weekend
from tillstar.functions.text import matches_fully, format_key
from tillstar.operators.joins import require_unique_keys
from tillstar.operators.ranking import with_row_number
from tillstar.operators.staging import union_all
from tillstar.session import enable_skew_join_optimization

# Generic natural key columns: the store or product name, its city or category, and the product size.
COMMON_KEY = ("name", "parent", "product_size")


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are identified by ``natural_key`` and assigned surrogate keys such as ``STR_001``."""

    name: str
    table: str
    id_column: str
    natural_key: tuple[str, ...]
    id_prefix: str
    id_width: int

    def members(self, lines: DataFrame) -> DataFrame:
        """Return the distinct natural keys in ``lines``."""
        return lines.select(*self.natural_key).distinct()

    def build(self, lines: DataFrame) -> DataFrame:
        """Build the dimension from ``lines``, numbering members consecutively from 1 in code point order."""
        return self.number(self.members(lines))

    def merge(self, existing: DataFrame, lines: DataFrame) -> DataFrame:
        """Append new members from ``lines``, flagged by ``is_new``, preserving existing rows and surrogate keys.

        New keys continue from the current maximum. Gaps are not reused, since old fact rows may
        still reference the missing keys.
        """
        member_id = col(self.id_column)
        digits = when(
            matches_fully(member_id, f"{self.id_prefix}[0-9]+"),
            substr(member_id, lit(len(self.id_prefix) + 1)),
        )
        max_id = existing.agg(
            coalesce(F.max(digits.cast("decimal(37,0)")), lit(0))
        ).scalar()
        new_members = self.number(
            self.members(lines).join(existing, list(self.natural_key), "left_anti"),
            after=max_id,
        )
        return existing.withColumn("is_new", lit(False)).unionByName(
            new_members.withColumn("is_new", lit(True))
        )

    def drift(
        self, existing: DataFrame, lines: DataFrame, fact: DataFrame
    ) -> DataFrame:
        """Return the surrogate keys that a rebuild with the new lines would change, with affected fact row counts."""
        key_columns = list(self.natural_key)
        member_name = col(self.natural_key[0])
        rebuilt = self.build(
            existing.select(*key_columns).unionByName(lines.select(*key_columns))
        )
        old_id = col(self.id_column).alias("old_id")
        new_id = col(self.id_column).alias("new_id")
        return (
            existing.select(old_id, *key_columns)
            .join(rebuilt.select(new_id, *key_columns), key_columns)
            .filter("old_id != new_id")
            .join(
                rebuilt.select(old_id, member_name.alias("taken_by")), "old_id", "left"
            )
            .join(fact.groupBy(old_id).count(), "old_id", "left")
            .withColumns(
                {"dimension": lit(self.name), "fact_lines": coalesce("count", lit(0))}
            )
            .select(
                "dimension",
                "old_id",
                "new_id",
                member_name.alias("name"),
                "taken_by",
                "fact_lines",
            )
        )

    def unique_keys(self, table: DataFrame) -> dict[str, DataFrame]:
        """Return the projections of the dimension table that must be unique: its surrogate and natural keys."""
        return {
            f"{self.table} id": table.select(self.id_column),
            self.table: table.select(*self.natural_key),
        }

    def in_common_form(self, members: DataFrame) -> DataFrame:
        """Rename key columns to generic names and tag rows by dimension, so stores and products can be unioned."""
        column_mapping = dict(
            zip((self.id_column, *self.natural_key), ("member_id", *COMMON_KEY))
        )
        return members.withColumnsRenamed(column_mapping).withColumn(
            "dimension", lit(self.name)
        )

    def number(self, members: DataFrame, after: Column | int = 0) -> DataFrame:
        """Assign surrogate keys to distinct members in code point order, starting at ``after + 1``."""
        member_id = format_key(self.id_prefix, after + col("place"), self.id_width)
        return with_row_number(members, self.natural_key).select(
            member_id.alias(self.id_column), *self.natural_key
        )


STORE = Dimension("store", "DimStore", "store_id", ("store", "city"), "STR_", 3)
PRODUCT = Dimension(
    "product",
    "DimProduct",
    "product_id",
    ("product", "category", "product_size"),
    "PRD_",
    4,
)


def date_dimension(lines: DataFrame) -> DataFrame:
    """Return one row per order date in ``lines``, with calendar attributes. Dates without sales are excluded."""
    return with_weekend_flag(
        lines.select("order_date")
        .distinct()
        .withColumns(calendar_parts(col("order_date")))
    )


def with_weekend_flag(dates: DataFrame) -> DataFrame:
    """Add ``is_weekend`` to a date dimension."""
    return dates.withColumn("is_weekend", is_weekend(col("order_date")))


def merge_dates(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Append new dates from ``lines`` to the existing date dimension and set the weekend flag on all rows."""
    return with_weekend_flag(existing).unionByName(
        date_dimension(lines).join(existing, "order_date", "left_anti")
    )


def resolve_cities(city_regions: DataFrame) -> DataFrame:
    """Deduplicate a manual mapping by city. Conflicting rows yield status ``conflict`` and a null province and region."""
    is_unambiguous = count("*") == 1
    return (
        city_regions.filter(col("city").isNotNull())
        .select("city", "province", "region")
        .distinct()
        .groupBy("city")
        .agg(
            *[
                when(is_unambiguous, F.max(column)).alias(column)
                for column in ("province", "region")
            ],
            when(is_unambiguous, "mapped").otherwise("conflict").alias("status"),
        )
    )


def location_dimension(stores: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Return one row per store city, with its province, region, mapping status and store count."""
    return (
        stores.groupBy("city")
        .agg(count("*").alias("stores"))
        .join(resolve_cities(city_regions), "city", "left")
        .select(
            "city",
            "province",
            "region",
            coalesce("status", lit("unmapped")).alias("status"),
            "stores",
        )
    )


def attach_surrogate_keys(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``store_id`` and ``product_id`` to cleaned lines, null where a member is unmatched.

    Raises if a dimension has duplicate surrogate or natural keys, so the joins cannot fan out.
    """
    require_unique_keys(STORE.unique_keys(stores) | PRODUCT.unique_keys(products))
    enable_skew_join_optimization(lines.sparkSession)
    return lines.join(stores, list(STORE.natural_key), "left").join(
        products, list(PRODUCT.natural_key), "left"
    )


def find_unmatched_members(keyed_lines: DataFrame) -> DataFrame:
    """Return the distinct stores and products left unmatched by :func:`attach_surrogate_keys`, with line counts."""
    return union_all(
        keyed_lines.filter(col(dimension.id_column).isNull())
        .groupBy(lit(dimension.name).alias("dimension"), *dimension.natural_key)
        .agg(count("*").alias("lines"))
        for dimension in (STORE, PRODUCT)
    )
