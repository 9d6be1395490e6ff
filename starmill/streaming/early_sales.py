"""Buffer early-arriving facts: sales received before their customer record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, make_dt_interval, when
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.conditions import all_not_null
from starmill.operators.dedup import keep_first
from starmill.operators.frames import union_by_name
from starmill.operators.joins import lookup
from starmill.operators.merge import MergedTable
from starmill.sources.scratch import materialize
from starmill.sources.versioned import partition_by_day
from starmill.streaming.batches import for_each_batch

MAX_WAIT_DAYS = 7

_SALE_COLUMNS = ("delivery_id", "sale_id", "customer_id", "received_at")


def early_sales_at(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of unresolved and released sales. Once set, ``released_at`` can only move earlier."""

    def keep_earliest_release(sales: DataFrame) -> DataFrame:
        return keep_first(sales, ["delivery_id"], ["released_at"])

    return MergedTable(
        spark,
        path,
        partition_by_day("received_at"),
        ["delivery_id"],
        keep_earliest_release,
        lambda changes: False,
    )


def open_first_records_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table that stores each new customer's earliest update time."""
    return MergedTable(
        spark,
        path,
        partition_by_day("changed_at"),
        ["customer_id"],
        _earliest_update_times,
    )


def buffer_early_sales(
    feed: DataFrame,
    updates: DataFrame,
    customers: DataFrame,
    early_sales: MergedTable,
    earliest_updates: MergedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Buffer deliveries with no match in ``customers`` and release them when a customer record arrives.

    A sale is ``released`` if its customer's earliest update is dated at most ``MAX_WAIT_DAYS`` after the sale was
    received, and stays ``unresolved`` otherwise. Updates are aggregated to one row per customer in
    ``earliest_updates``, which avoids the many-to-many fan-out of a stream-stream join.
    """
    known_ids = materialize(customers.select("customer_id").distinct())
    events = union_by_name(
        [feed.select(*_SALE_COLUMNS), updates.select("customer_id", "changed_at")]
    )

    def resolve_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmatched_events = materialize(
            lookup(batch_df, known_ids, ["customer_id"], "left_anti"), feed.sparkSession
        )
        batch_updates = _earliest_update_times(
            unmatched_events.filter(all_not_null("changed_at"))
        )
        earliest_updates.merge(batch_updates, batch_id)

        affected_sales = unmatched_events.filter(all_not_null("delivery_id")).select(
            *_SALE_COLUMNS
        )
        if early_sales.exists():
            affected_sales = affected_sales.union(
                lookup(
                    early_sales.read(), batch_updates, ["customer_id"], "left_semi"
                ).select(*_SALE_COLUMNS)
            )
        early_sales.merge(
            _with_status(affected_sales.distinct(), earliest_updates.read()), batch_id
        )

    return for_each_batch(
        events.filter(all_not_null("customer_id")), checkpoint, resolve_batch
    )


def _earliest_update_times(updates: DataFrame) -> DataFrame:
    return updates.groupBy("customer_id").agg(F.min("changed_at").alias("changed_at"))


def _with_status(sales: DataFrame, earliest_updates: DataFrame) -> DataFrame:
    within_max_wait = col("changed_at") <= col("received_at") + make_dt_interval(
        lit(MAX_WAIT_DAYS)
    )
    return lookup(sales, earliest_updates, ["customer_id"], "left").select(
        *_SALE_COLUMNS,
        when(within_max_wait, "released").otherwise("unresolved").alias("status"),
        when(within_max_wait, greatest("received_at", "changed_at")).alias(
            "released_at"
        ),
    )
