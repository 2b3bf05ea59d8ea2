"""Column names, types and file headers for the sales tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

DEFAULT_SHEET = "SalesData"

# Required sales sheet headers, in sheet order, mapped to their column names.
SHEET_HEADINGS = {
    "OrderID": "order_id",
    "OrderDate": "order_date",
    "OrderTime": "order_time",
    "Hour": "order_hour",
    "Store": "store",
    "City": "city",
    "Category": "category",
    "Product": "product",
    "Size": "product_size",
    "Quantity": "quantity",
    "UnitPrice": "unit_price",
    "Discount": "discount",
    "Revenue": "revenue",
    "Cost": "cost",
    "Profit": "profit",
    "PaymentMethod": "payment_method",
    "CustomerType": "customer_type",
}

# Column names mapped to their headers in the CSV files that the dashboard loads.
EXPORT_HEADINGS = {column: header for header, column in SHEET_HEADINGS.items()} | {
    "store_id": "StoreID",
    "product_id": "ProductID",
    "cal_year": "Year",
    "cal_quarter": "Quarter",
    "month_name": "Month",
    "day_of_month": "Day",
    "day_name": "DayName",
    "province": "Province",
    "region": "Region",
}

ROW_KEY_COLUMNS = ("source_file", "source_row")
# Columns that identify each delivery of an order and define the delivery sort order.
DELIVERY_COLUMNS = ("received_at", "source_file")
CELL_COLUMNS = tuple(SHEET_HEADINGS.values())
MONEY_COLUMNS = ("unit_price", "discount", "revenue", "cost", "profit")
TEXT_COLUMNS = (
    "store",
    "city",
    "product",
    "category",
    "product_size",
    "payment_method",
    "customer_type",
)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_text_order_ids(schema: StructType) -> StructType:
    """Return the schema with a string ``order_id``, since workbook order ids can be arbitrary text."""
    return build_schema(
        **{field.name: field.dataType for field in schema} | {"order_id": TEXT}
    )


# Date and time cells keep their cell type, because the number 44230 is a date and the string "44230" is not.
TYPED_CELL = build_schema(kind=TEXT, cell=TEXT)

SHEET_ROWS = build_schema(
    source_file=TEXT,
    source_row=INTEGER,
    received_at=TimestampNTZType(),
    **dict.fromkeys(CELL_COLUMNS, TEXT)
    | {"order_id": INTEGER, "order_date": TYPED_CELL, "order_time": TYPED_CELL},
)
WORKBOOKS = build_schema(
    source_file=TEXT, received_at=TimestampNTZType(), file_bytes=BinaryType()
)
FACT_EXPORTS = build_schema(source_file=TEXT, file_bytes=BinaryType())

FACT_SALES = build_schema(
    order_id=INTEGER,
    order_date=DATE,
    order_time=TEXT,
    order_hour=INTEGER,
    store_id=TEXT,
    product_id=TEXT,
    quantity=INTEGER,
    **dict.fromkeys(MONEY_COLUMNS, MONEY),
    payment_method=TEXT,
    customer_type=TEXT,
)
FACT_COLUMNS = tuple(FACT_SALES.fieldNames())

DIM_STORE = build_schema(store_id=TEXT, store=TEXT, city=TEXT)
DIM_PRODUCT = build_schema(
    product_id=TEXT, product=TEXT, category=TEXT, product_size=TEXT
)
DIM_DATE = build_schema(
    order_date=DATE,
    cal_year=INTEGER,
    cal_quarter=INTEGER,
    month_name=TEXT,
    day_of_month=INTEGER,
    day_name=TEXT,
)
CITY_REGIONS = build_schema(city=TEXT, province=TEXT, region=TEXT)

SLICER_SELECTIONS = build_schema(
    selection_id=INTEGER,
    title=TEXT,
    date_from=DATE,
    date_to=DATE,
    **dict.fromkeys(
        ("stores", "cities", "categories", "payment_methods", "customer_types"),
        ArrayType(TEXT),
    ),
)
