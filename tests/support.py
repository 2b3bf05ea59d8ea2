"""Test data builders and assertion helpers. All names and figures are synthetic."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar import schema
from tillstar.model.star import Star
from tillstar.sources.tables import TABLE_SCHEMAS

STORES = [
    ("STR_001", "Airport", "Westby"),
    ("STR_002", "Harbour", "Midham"),
    ("STR_003", "Station", "Eastby"),
    ("STR_004", "Station", "Northam"),
]
PRODUCTS = [
    ("PRD_0001", "Bagel", "Bakery", "Small"),
    ("PRD_0002", "Green Tea", "Tea", "Medium"),
    ("PRD_0003", "Latte", "Coffee", "Large"),
    ("PRD_0004", "Latte", "Coffee", "Small"),
]
CITY_REGIONS = [
    ("Westby", "Coast", "West"),
    ("Midham", "Plain", "Central"),
    ("Eastby", "Hills", "West"),
    ("Northam", "Plain", "Central"),
]


def cell(kind: str | None, text: str | None) -> dict:
    return {"kind": kind, "cell": text}


def make_raw_row(source_row: int = 2, **cells) -> dict:
    """Build a valid worksheet row with optional cell overrides. String dates and times are wrapped as text cells."""
    row = {
        "source_file": "a.xlsx",
        "source_row": source_row,
        "received_at": datetime(2024, 1, 7, 3),
        "order_id": 1,
        "order_date": "2024-01-06",
        "order_time": "08:15:00",
        "order_hour": "8",
        "store": "Harbour",
        "city": "Midham",
        "category": "Coffee",
        "product": "Latte",
        "product_size": "Large",
        "quantity": "2",
        "unit_price": "5",
        "discount": "0",
        "revenue": "10",
        "cost": "6",
        "profit": "4",
        "payment_method": "Cash",
        "customer_type": "New",
    } | cells
    return row | {
        name: cell("text", row[name])
        for name in ("order_date", "order_time")
        if isinstance(row[name], str)
    }


def make_fact_line(
    order_id: int = 1, order_date: str | date = "2024-01-06", **values
) -> dict:
    """Build a sales fact row with optional overrides. Monetary values may be strings or numbers."""
    line = {
        "order_id": order_id,
        "order_date": date.fromisoformat(str(order_date)),
        "order_time": "08:15:00",
        "order_hour": 8,
        "store_id": "STR_002",
        "product_id": "PRD_0003",
        "quantity": 2,
        "unit_price": 5,
        "discount": 0,
        "revenue": 10,
        "cost": 6,
        "profit": 4,
        "payment_method": "Cash",
        "customer_type": "New",
    } | values
    return line | {
        name: Decimal(str(line[name])).quantize(Decimal("0.01"))
        for name in schema.MONEY_COLUMNS
    }


def sample_fact_lines() -> list[dict]:
    """Return fact rows covering a two-line order, two store names tied for first, a loss and a zero-revenue store."""
    columns = (
        "order_hour",
        "store_id",
        "product_id",
        "quantity",
        "revenue",
        "profit",
        "customer_type",
    )
    lines = [
        (1, "2024-01-06", 8, "STR_002", "PRD_0003", 2, 10, 4, "New"),
        (1, "2024-01-06", 8, "STR_002", "PRD_0001", 1, 4, 1, "New"),
        (2, "2024-01-08", 12, "STR_002", "PRD_0004", 4, 16, 6, "Returning"),
        (3, "2024-02-29", 14, "STR_003", "PRD_0002", 5, 18, 7, "Returning"),
        (4, "2024-02-29", 15, "STR_004", "PRD_0003", 3, 12, -1, "Returning"),
        (5, "2025-01-04", 13, "STR_001", "PRD_0001", 0, 0, 0, "New"),
    ]
    return [
        make_fact_line(order_id, day, **dict(zip(columns, values)))
        for order_id, day, *values in lines
    ]


def make_arrow_table(
    rows: Iterable[dict | tuple], table_schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], table_schema: StructType | str
) -> DataFrame:
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    result_df = make_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).select("place", column_fn(col("value")))
    return [result for _, result in sorted(result_df.collect())]


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schema.SHEET_ROWS)


def make_star(
    spark: SparkSession,
    lines: Iterable[dict],
    stores=STORES,
    products=PRODUCTS,
    dates=(),
) -> Star:
    schemas = (schema.FACT_SALES, schema.DIM_STORE, schema.DIM_PRODUCT, schema.DIM_DATE)
    return Star(
        *(
            make_df(spark, rows, table_schema)
            for rows, table_schema in zip((lines, stores, products, dates), schemas)
        )
    )


def write_data_folder(data_dir: Path, **tables: list) -> str:
    """Write the tables as Parquet files and return the directory path. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"only in the result: {list(Counter(actual_rows) - Counter(expected_rows))[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL query's result in DuckDB."""
    expected = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = [
        (name, str(dtype).lower().replace("varchar", "string"))
        for name, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected.fetchall())


def _sort_rows(rows: Iterable) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, Decimal))
        ]
        return (
            exact_values,
            [value for value in row if isinstance(value, Decimal)],
            [v for v in row if isinstance(v, float)],
        )

    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=get_sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
