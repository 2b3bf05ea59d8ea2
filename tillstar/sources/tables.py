"""Readers for the Parquet tables of a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar import schema
from tillstar.sources.files import restore_files
from tillstar.sources.filesystem import literally
from tillstar.sources.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "workbooks": schema.WORKBOOKS,
    "sheet_rows": schema.SHEET_ROWS,
    "fact_exports": schema.FACT_EXPORTS,
    "fact_sales": schema.FACT_SALES,
    "dim_store": schema.DIM_STORE,
    "dim_product": schema.DIM_PRODUCT,
    "dim_date": schema.DIM_DATE,
    "city_regions": schema.CITY_REGIONS,
    "slicer_selections": schema.SLICER_SELECTIONS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        literally(f"{data_dir}/{name}.parquet")
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    file_schema: StructType,
    bytes_per_batch: int = 2**38,
) -> DataFrame:
    """Read the Parquet files arriving under a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(file_schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.parquet(literally(folder))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 3 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw worksheet rows, repartitioning if needed because cleaning costs far more than the shuffle."""
    return spread(read_table(spark, data_dir, "sheet_rows"), *schema.ROW_KEY_COLUMNS)


def restore_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract the files of an archive table into a scratch folder and return its path."""
    folder = create_scratch_folder(spark, table_name)
    restore_files(read_table(spark, data_dir, table_name), folder)
    return folder
