"""Schemas and readers for the retail input tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def _build_schema(*, then: StructType | None = None, **columns: DataType) -> StructType:
    return StructType(
        [
            *(StructField(name, data_type) for name, data_type in columns.items()),
            *(then or []),
        ]
    )


SALES_SCHEMA = _build_schema(
    sale_id=TEXT,
    order_datetime=TIMESTAMP,
    store_id=TEXT,
    product_id=TEXT,
    customer_id=TEXT,
    quantity=INT,
    unit_price=MONEY,
    discount=MONEY,
    payment_type=TEXT,
    channel=TEXT,
)
CUSTOMERS_SCHEMA = _build_schema(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    state=TEXT,
    loyalty_tier=TEXT,
    signup_date=DATE,
)
PRODUCTS_SCHEMA = _build_schema(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    sub_category=TEXT,
    brand=TEXT,
    unit_cost=MONEY,
)
STORES_SCHEMA = _build_schema(
    store_id=TEXT,
    store_name=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    store_format=TEXT,
    opening_date=DATE,
)
CALENDAR_SCHEMA = _build_schema(
    date_key=INT,
    full_date=DATE,
    day=INT,
    month=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
    is_weekend=INT,
)

SCHEMAS = {
    "raw_customers": CUSTOMERS_SCHEMA,
    "raw_products": PRODUCTS_SCHEMA,
    "raw_stores": STORES_SCHEMA,
    "raw_sales": SALES_SCHEMA,
    "ref_calendar": CALENDAR_SCHEMA,
    "sales_feed": _build_schema(
        delivery_id=LONG, received_at=TIMESTAMP, then=SALES_SCHEMA
    ),
    "customer_updates": _build_schema(
        update_id=LONG, changed_at=TIMESTAMP, then=CUSTOMERS_SCHEMA
    ),
    "product_updates": _build_schema(
        update_id=LONG, changed_at=TIMESTAMP, then=PRODUCTS_SCHEMA
    ),
    "sales_csv_lines": _build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
}

# The input table for each source of a full refresh.
SOURCE_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "stores": "raw_stores",
    "sales": "raw_sales",
    "calendar": "ref_calendar",
}

# The table that contains a source's incremental updates.
DELIVERY_TABLES = {
    "sales": "sales_feed",
    "customers": "customer_updates",
    "products": "product_updates",
}
# Join customers last, as it is the only master table likely to be too large to broadcast.
LOOKUP_ORDER = ("store", "product", "customer")

# Ordering columns for deduplicating sales and master rows: the version with the highest values is kept.
DELIVERY_ORDER = ("received_at", "delivery_id")
UPDATE_ORDER = ("changed_at", "update_id")


class MasterTables(NamedTuple):
    """The master tables referenced by sales. Each field name is the prefix of that table's ID column."""

    customer: DataFrame
    product: DataFrame
    store: DataFrame


class Sources(NamedTuple):
    """The five source tables of a full refresh."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    calendar: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*SCHEMAS[name].names)
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the five sources from a directory of Parquet tables."""
    return Sources(
        **{
            source: read_table(spark, data_dir, table)
            for source, table in SOURCE_TABLES.items()
        }
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the incremental deliveries from a directory of Parquet tables, keyed by source name."""
    return {
        source: read_table(spark, data_dir, table)
        for source, table in DELIVERY_TABLES.items()
    }


def read_masters(spark: SparkSession, data_dir: str) -> MasterTables:
    """Read the three master tables from a directory of Parquet tables."""
    return MasterTables(
        *(
            read_table(spark, data_dir, name)
            for name in ("raw_customers", "raw_products", "raw_stores")
        )
    )
