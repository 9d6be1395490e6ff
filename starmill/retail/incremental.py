"""Incremental loads for stored sales, the fact table, the customer dimension and the daily summary.

Loads are idempotent: reapplying the same changes leaves every table unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lit, when

from starmill.operators.dedup import keep_first, keep_first_mostly_unique, keep_latest
from starmill.operators.dimensions import changed_members
from starmill.operators.frames import alias_columns, union_by_name
from starmill.operators.joins import lookup, materialize_if_large, unmatched_groups
from starmill.operators.keys import add_surrogate_key, next_key
from starmill.operators.merge import MergedTable, merge_into
from starmill.quality import checks
from starmill.quality.gate import enforce
from starmill.retail.sales import daily_channel_totals, with_dimension_keys, sale_date
from starmill.retail.star import build_dim_customer, customer_columns
from starmill.retail.tables import (
    DELIVERY_ORDER,
    LONG,
    TIMESTAMP,
    UPDATE_ORDER,
    MasterTables,
)
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable, partition_by_month

CUSTOMERS_PER_RANGE = 1_000_000

# The incremental fact table references dates by date_key, which unlike date_sk is stable when earlier dates arrive.
INCREMENTAL_FACT_COLUMNS = (
    "sale_id",
    "date_key",
    "store_sk",
    "product_sk",
    "customer_sk",
    "order_datetime",
    "quantity",
    "net_amount",
    "channel",
)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, keeping the first when ordered by the remaining columns."""
    return keep_first_mostly_unique(df.filter(col(key).isNotNull()), [key])


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each non-null ``sale_id``."""
    deliveries = feed.filter(col("sale_id").isNotNull())
    return keep_latest(deliveries, ["sale_id"], DELIVERY_ORDER)


def build_version_history(
    snapshot: DataFrame, updates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``valid_from``: the snapshot row, plus the latest update at each timestamp.

    The snapshot must have one row per key. That row is the initial version and has a null ``valid_from``.
    """
    versions = updates.filter(col(key).isNotNull()).select(
        key, col("changed_at").alias("valid_from"), "update_id", *attributes
    )
    deduplicated = keep_latest(versions, [key, "valid_from"], ["update_id"]).drop(
        "update_id"
    )
    return union_by_name([deduplicated, snapshot.select(key, *attributes)])


def current_sales_at(
    spark: SparkSession, path: str, layout: Mapping[str, Column] | None = None
) -> MergedTable:
    """Return the table that stores the latest version of each sale, even if deliveries arrive out of order.

    ``merge_action`` is ``kept`` for an unchanged snapshot row, ``updated`` for a changed one, or ``inserted`` for a
    sale added by the feed. Compaction rewrites every affected partition. Partitions are monthly unless ``layout``
    is given, such as ``partition_by_day("order_datetime")`` for a large table. The layout must stay the same for
    the lifetime of the table.
    """

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        was_exported = bool_or(col("merge_action") != "inserted").alias("was_exported")
        latest = keep_latest(
            versions, ["sale_id"], DELIVERY_ORDER, summaries=[was_exported]
        )
        action = when(col("was_exported"), "updated").otherwise("inserted")
        return latest.withColumn("merge_action", action).drop("was_exported")

    layout = partition_by_month("order_datetime") if layout is None else layout
    return MergedTable(spark, path, layout, ["sale_id"], get_latest_versions)


def init_current_sales(table: MergedTable, sales: DataFrame) -> None:
    """Initialize the table from a snapshot deduplicated by ``sale_id``. Any delivery supersedes the snapshot row."""
    initial_metadata = {
        "delivery_id": lit(None).cast(LONG),
        "received_at": lit(None).cast(TIMESTAMP),
        "merge_action": lit("kept"),
    }
    table.base.replace(
        deduplicate_by_key(sales, "sale_id").withColumns(initial_metadata)
    )


def merge_deliveries(
    table: MergedTable, feed: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert deliveries into the table returned by ``current_sales_at``, writing only the incoming rows."""
    table.merge(
        latest_deliveries(feed).withColumn("merge_action", lit("inserted")), batch_id
    )


def partition_by_key_range() -> dict[str, Column]:
    """Return a layout that range-partitions by ``customer_sk``, so small updates rewrite only a few partitions."""
    return {"key_range": floor(col("customer_sk") / CUSTOMERS_PER_RANGE)}


def live_customers_at(spark: SparkSession, path: str) -> MergedTable:
    """Return a customer dimension for streaming updates that avoids rewriting most partitions in each batch."""
    keys = ["customer_sk"]
    return MergedTable(
        spark,
        path,
        partition_by_key_range(),
        keys,
        lambda df: keep_latest(df, keys, UPDATE_ORDER),
    )


def build_customer_upserts(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dimension rows to update or insert, preserving existing surrogate keys."""
    changes = updates.select(*alias_columns(customer_columns()), *UPDATE_ORDER)
    return changed_members(
        dimension, changes, "customer_code", "customer_sk", UPDATE_ORDER
    )


def read_customer_dimension(table: VersionedTable | MergedTable) -> DataFrame:
    """Read the customer dimension without its merge metadata columns."""
    return table.read().drop(*UPDATE_ORDER)


def init_customer_dimension(table: VersionedTable, customers: DataFrame) -> None:
    """Load a deduplicated customer snapshot with surrogate keys. Any update supersedes the snapshot row."""
    initial_metadata = {
        "changed_at": lit(None).cast(TIMESTAMP),
        "update_id": lit(None).cast(LONG),
    }
    dimension = build_dim_customer(deduplicate_by_key(customers, "customer_id"))
    table.replace(dimension.withColumns(initial_metadata))


def merge_customer_updates(table: VersionedTable, updates: DataFrame) -> None:
    """Upsert each customer's latest version (SCD type 1). Commit only if natural and surrogate keys are unique."""

    def validate_unique_keys(merged: DataFrame) -> None:
        enforce(
            [
                checks.unique(merged, ["customer_code"]),
                checks.unique(merged, ["customer_sk"]),
            ]
        )

    merge_into(
        table,
        materialize(build_customer_upserts(table.read(), updates)),
        ["customer_sk"],
        audit=validate_unique_keys,
    )


def init_fact(
    table: VersionedTable, sales: DataFrame, dimension_keys: MasterTables
) -> None:
    """Initialize the fact table from a snapshot's valid sales, keeping duplicates. Surrogate keys start at 1."""
    valid_sales = _filter_loadable_sales(sales, dimension_keys).select(
        *INCREMENTAL_FACT_COLUMNS
    )
    table.replace(add_surrogate_key(valid_sales, "sale_sk", INCREMENTAL_FACT_COLUMNS))


def append_new_sales(
    table: VersionedTable, feed: DataFrame, dimension_keys: MasterTables
) -> DataFrame:
    """Append the first valid delivery of each sale not yet in the fact table, and return the appended rows."""
    fact = table.read()
    first_key = next_key(fact, "sale_sk")
    # Filter the fact table to the incoming ids first, so that it is scanned rather than shuffled.
    incoming_ids = materialize_if_large(feed.select("sale_id").distinct())
    existing_ids = lookup(
        fact.select("sale_id"), incoming_ids, ["sale_id"], "left_semi"
    )
    candidates = _filter_loadable_sales(feed, dimension_keys).select(
        "delivery_id", *INCREMENTAL_FACT_COLUMNS
    )
    new_sales = unmatched_groups(
        keep_first(candidates, ["sale_id"], ["delivery_id"]), existing_ids, "sale_id"
    )
    table.append(
        add_surrogate_key(new_sales, "sale_sk", ["delivery_id"], start=first_key).drop(
            "delivery_id"
        )
    )
    return table.read().filter(col("sale_sk") >= first_key)


def refresh_daily_summary(
    summary: VersionedTable, sales: DataFrame, feed: DataFrame
) -> None:
    """Apply the feed to the daily summary of ``sales``, recomputing only the affected dates."""
    corrections = materialize(latest_deliveries(feed))
    corrected_ids = corrections.select("sale_id")
    superseded = lookup(sales, corrected_ids, ["sale_id"], "left_semi")
    affected_dates = materialize(
        superseded.select(sale_date())
        .union(corrections.select(sale_date()))
        .dropna()
        .distinct()
    )
    (min_date,) = affected_dates.agg(F.min("sale_date").cast("string")).first()

    # The lower bound is pushed down to the scan, so files of older sales can be skipped.
    recent = sales.filter(
        col("order_datetime") >= lit(min_date).cast(TIMESTAMP)
    ).select("*", sale_date())
    unchanged = lookup(
        lookup(recent, affected_dates, ["sale_date"], "left_semi"),
        corrected_ids,
        ["sale_id"],
        "left_anti",
    )
    recomputed = daily_channel_totals(
        unchanged.select(*sales.columns).union(corrections.select(*sales.columns))
    )
    summary.replace(
        lookup(summary.read(), affected_dates, ["sale_date"], "left_anti").unionByName(
            recomputed
        )
    )


def _filter_loadable_sales(sales: DataFrame, dimension_keys: MasterTables) -> DataFrame:
    return with_dimension_keys(sales, dimension_keys).filter(col("reasons").isNull())
