"""Dimension and fact tables built from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.dimensions import resolve_key
from starmill.plans.refusals import fall_back_to_empty_star
from starmill.quality.gate import QualityError
from starmill.retail import star
from starmill.retail.tables import read_sources, read_table

FLAT_SALES_COLUMNS = (
    "sale_id",
    "order_datetime",
    "date_key",
    "customer_code",
    "full_name",
    "loyalty_tier",
    "product_code",
    "category",
    "premium_flag",
    "store_code",
    "region",
    "store_format",
    "channel",
    "quantity",
    "net_amount",
)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, adding a sequential surrogate key and a full name to every customer row."""
    return star.build_dim_customer(read_table(spark, data_dir, "raw_customers"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, adding a sequential surrogate key and the premium flag to every product row."""
    return star.build_dim_product(read_table(spark, data_dir, "raw_products"))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, adding a sequential surrogate key to every store row."""
    return star.build_dim_store(read_table(spark, data_dir, "raw_stores"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: the manually maintained calendar as is, plus a derived row per missing sale date."""
    return star.build_dim_date(
        read_table(spark, data_dir, "ref_calendar"),
        read_table(spark, data_dir, "raw_sales"),
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unvalidated sales fact table with four dimension keys, gross and net amounts, and a sequential key."""
    return star.build_star_schema(read_sources(spark, data_dir)).fact_sales


def star_schema_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the validated star schema into a dashboard sales table. Return no rows if the quality gate fails."""
    try:
        tables = star.build_checked_star_schema(
            read_sources(spark, data_dir), by_customer=True
        )
    except QualityError as error:
        tables = fall_back_to_empty_star(error)
    return star.flatten(tables, FLAT_SALES_COLUMNS)


def lookup_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sale's customer surrogate key with a null-safe join, so null customer IDs match each other."""
    sales = read_table(spark, data_dir, "raw_sales")
    customers = dim_customer(spark, data_dir)
    sale_keys = sales.select("sale_id", "order_datetime", "customer_id")
    return resolve_key(
        sale_keys,
        "customer_id",
        customers,
        "customer_code",
        "customer_sk",
        null_safe=True,
    )
