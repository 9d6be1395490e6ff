"""Dimension maintenance: upserts (SCD Type 1), history tracking (SCD Type 2) and inferred members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.dimensions import infer_members, number_members, resolve_key
from starmill.operators.history import validity_periods
from starmill.retail import incremental
from starmill.retail.sales import sale_rows
from starmill.retail.tables import read_table
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import resolve_zones

TRACKED_ATTRIBUTES = {
    "customer": ("city", "state", "loyalty_tier"),
    "product": ("category", "sub_category", "unit_cost"),
}


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert updates into the customer dimension, initializing it from the export if missing. Keys never change."""
    dimension = VersionedTable(
        spark,
        f"{resolve_zones(spark, root).curated}/current_customers",
        incremental.partition_by_key_range(),
    )
    if not dimension.version():
        incremental.init_customer_dimension(
            dimension, read_table(spark, data_dir, "raw_customers")
        )
    incremental.merge_customer_updates(
        dimension, read_table(spark, data_dir, "customer_updates")
    )
    return incremental.read_customer_dimension(dimension)


def dim_customer_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's city, state and loyalty tier."""
    return _write_history(spark, data_dir, root, "customer")


def dim_product_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's category, subcategory and unit cost."""
    return _write_history(spark, data_dir, root, "product")


def inferred_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Add an inferred member for each customer that appears only in sales, and count sales per surrogate key."""
    sales = read_table(spark, data_dir, "raw_sales").select(
        "customer_id", "order_datetime"
    )
    registered = number_members(
        read_table(spark, data_dir, "raw_customers"), "customer_id", "customer_sk"
    )
    all_customers = infer_members(registered, sales, "customer_id", "customer_sk")
    table = VersionedTable(
        spark, f"{resolve_zones(spark, root).curated}/customers_with_inferred"
    )
    table.replace(all_customers.withColumnRenamed("customer_id", "customer_code"))

    dimension = table.read()
    activity = (
        resolve_key(
            sales,
            "customer_id",
            dimension,
            "customer_code",
            "customer_sk",
            null_safe=True,
        )
        .groupBy("customer_sk")
        .agg(sale_rows(), F.min("order_datetime").alias("first_sale"))
    )
    return dimension.join(activity, "customer_sk", "left").fillna(0, ["sale_rows"])


def _write_history(
    spark: SparkSession, data_dir: str, root: str | None, entity: str
) -> DataFrame:
    key = f"{entity}_id"
    tracked_columns = TRACKED_ATTRIBUTES[entity]
    snapshot = incremental.deduplicate_by_key(
        read_table(spark, data_dir, f"raw_{entity}s"), key
    )
    versions = incremental.build_version_history(
        snapshot, read_table(spark, data_dir, f"{entity}_updates"), key, tracked_columns
    )
    history = VersionedTable(
        spark, f"{resolve_zones(spark, root).curated}/{entity}_history"
    )
    history.replace(validity_periods(versions, key, tracked_columns))
    return history.read()
