"""Dashboard refresh job: build the tables for the four dashboard pages from the CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar import schema
from tillstar.concurrency import map_concurrently
from tillstar.model.dimensions import PRODUCT, STORE
from tillstar.model.integrity import check_integrity
from tillstar.model.star import DATE_TABLE, FACT_TABLE, LOCATION_TABLE, Filters, Star
from tillstar.operators.joins import require_unique_keys
from tillstar.reports import pages
from tillstar.sources.csv_tables import read_validated_csv
from tillstar.sources.filesystem import SharedPath
from tillstar.sources.publication import Publication, Version

PAGES = {
    "PerformanceSummary": pages.performance_summary,
    "ProductInsights": pages.product_insights,
    "CustomerInsights": pages.customer_insights,
    "StoreGeography": pages.store_geography,
    "Cards": pages.all_cards,
}

EXPORT_SCHEMAS = {
    FACT_TABLE: schema.with_text_order_ids(schema.FACT_SALES),
    STORE.table: schema.DIM_STORE,
    PRODUCT.table: schema.DIM_PRODUCT,
    DATE_TABLE: schema.DIM_DATE,
    LOCATION_TABLE: schema.CITY_REGIONS,
}


def load_star_csv(spark: SparkSession, csv_folder: str) -> Star:
    """Eagerly load a star schema from CSV, parsing it once. A malformed record raises an error naming its file.

    The folder is either a published export or contains standalone files such as ``FactSales.csv``.
    """
    version = Publication(spark, csv_folder).latest()
    if version.number:
        names = [
            name
            for name in EXPORT_SCHEMAS
            if name != LOCATION_TABLE or name in version.tables
        ]
        sources = {
            name: (
                *version.folders(name),
                StructType.fromJson(version.tables[name].schema),
            )
            for name in names
        }
    else:
        paths = {name: f"{csv_folder}/{name}.csv" for name in EXPORT_SCHEMAS}
        existing = [
            name for name, path in paths.items() if SharedPath(spark, path).exists()
        ]
        if missing := [
            path
            for name, path in paths.items()
            if name not in (*existing, LOCATION_TABLE)
        ]:
            raise FileNotFoundError(f"No published export and no {', '.join(missing)}")
        sources = {name: (paths[name], EXPORT_SCHEMAS[name]) for name in existing}
    return Star.from_tables(
        map_concurrently(
            spark, lambda source: read_validated_csv(spark, *source), sources
        )
    )


def refresh_dashboard(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    filters: Filters | None = None,
    city_regions: DataFrame | None = None,
) -> Version:
    """Publish one table per page plus ``Cards``, all from the same version of the star schema.

    Duplicate dimension keys fail the job. Unmatched foreign keys do not: their sales are grouped under a
    null member, and the keys are listed in ``UnknownKeys``. Regions come from ``city_regions``, falling
    back to the export's location table, and are null if neither is available.
    """
    star = load_star_csv(spark, csv_folder)
    if city_regions is not None:
        star = star.located(city_regions)
    elif star.locations is None:
        star = star.located(spark.createDataFrame([], schema.CITY_REGIONS))
    else:
        require_unique_keys({LOCATION_TABLE: star.locations.select("city")})
    integrity = check_integrity(star)
    integrity.require_none("repeated")

    filtered_star = star.sliced(**(filters or {}))
    tables = map_concurrently(
        spark, lambda build_page: build_page(filtered_star), PAGES
    )
    tables["UnknownKeys"] = integrity.findings.filter("problem = 'unmapped'")
    return Publication(spark, output_folder).publish(tables)
