"""Customer standardisation and snapshot diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmill.functions.conditions import all_not_null
from starmill.functions.text import (
    ascii_lower,
    ascii_upper,
    normalize_nfc,
    empty_to_null,
    collapse_whitespace,
    valid_email,
)
from starmill.operators.dedup import keep_latest
from starmill.operators.history import diff_snapshots
from starmill.operators.merge import merge_into
from starmill.retail.incremental import deduplicate_by_key
from starmill.retail.tables import CUSTOMERS_SCHEMA, TEXT, UPDATE_ORDER, read_table
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import resolve_zones


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Normalise Unicode, whitespace and case, then deduplicate. ``source_rows`` counts each record's input rows."""
    string_columns = [
        field.name for field in CUSTOMERS_SCHEMA if field.dataType == TEXT
    ]
    cleaned = (
        customers.withColumns(
            {name: collapse_whitespace(normalize_nfc(name)) for name in string_columns}
        )
        .withColumns({name: empty_to_null(name) for name in string_columns})
        .withColumns(
            {
                "customer_id": ascii_upper("customer_id"),
                "state": ascii_upper("state"),
                "email": ascii_lower(valid_email("email")),
            }
        )
    )
    return cleaned.groupBy(*CUSTOMERS_SCHEMA.names).agg(count("*").alias("source_rows"))


def stage_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the customer staging table with the standardised export and return its contents."""
    staging_table = VersionedTable(
        spark, f"{resolve_zones(spark, root).staging}/customers"
    )
    staging_table.replace(
        standardise_customers(read_table(spark, data_dir, "raw_customers"))
    )
    return staging_table.read()


def staging_snapshot_diff(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Snapshot customers before and after upserting their updates, and return every changed value."""
    snapshots = VersionedTable(
        spark, f"{resolve_zones(spark, root).staging}/customer_snapshots"
    )
    snapshots.replace(
        deduplicate_by_key(read_table(spark, data_dir, "raw_customers"), "customer_id")
    )
    base_version = snapshots.version()

    updates = read_table(spark, data_dir, "customer_updates").filter(
        all_not_null("customer_id")
    )
    merge_into(
        snapshots,
        keep_latest(updates, ["customer_id"], UPDATE_ORDER).drop(*UPDATE_ORDER),
        ["customer_id"],
    )
    return diff_snapshots(
        snapshots.read(version=base_version), snapshots.read(), "customer_id"
    )
