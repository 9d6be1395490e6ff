"""Incremental loads from the sales feed. A missing target table is initialized from the sales export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starmill.operators.frames import alias_columns, union_by_name
from starmill.operators.joins import lookup
from starmill.operators.merge import merge_into
from starmill.retail import incremental
from starmill.retail.sales import (
    daily_channel_totals,
    assign_surrogate_keys,
    sale_month,
    total_net_amount,
)
from starmill.retail.tables import SALES_SCHEMA, read_masters, read_table
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable, partition_by_month
from starmill.sources.zones import resolve_zones


def sales_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed and return the current version of every sale. Rows with a null ``sale_id`` are quarantined."""
    staging = resolve_zones(spark, root).staging
    sales = read_table(spark, data_dir, "raw_sales")
    feed = read_table(spark, data_dir, "sales_feed")
    current_sales = incremental.current_sales_at(spark, f"{staging}/current_sales")
    quarantine = VersionedTable(spark, f"{staging}/current_sales_quarantine")
    if not current_sales.exists():
        incremental.init_current_sales(current_sales, sales)
    incremental.merge_deliveries(current_sales, feed)
    has_null_id = col("sale_id").isNull()
    if quarantine.version():
        quarantine.append(
            lookup(
                feed.filter(has_null_id),
                quarantine.read(),
                ["delivery_id"],
                "left_anti",
            )
        )
    else:
        quarantine.replace(union_by_name([sales, feed]).filter(has_null_id))
    return current_sales.read().select(*SALES_SCHEMA.names, "merge_action")


def fact_incremental_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the feed's new sales to the fact table, continuing its key sequence, and return the appended rows."""
    path = f"{resolve_zones(spark, root).curated}/growing_fact_sales"
    fact = VersionedTable(spark, path)
    dimension_keys = assign_surrogate_keys(
        read_masters(spark, data_dir), f"{path}_keys"
    )
    if not fact.version():
        incremental.init_fact(
            fact, read_table(spark, data_dir, "raw_sales"), dimension_keys
        )
    appended = incremental.append_new_sales(
        fact, read_table(spark, data_dir, "sales_feed"), dimension_keys
    )
    return appended.drop("order_datetime", "channel")


def sales_month_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill late-arriving and corrected sales into the month-partitioned table, and reconcile monthly row counts.

    Only partitions with removed or added rows are rewritten.
    """
    table = VersionedTable(
        spark,
        f"{resolve_zones(spark, root).staging}/sales_by_month",
        partition_by_month("order_datetime"),
    )
    if not table.version():
        table.replace(
            read_table(spark, data_dir, "raw_sales").select("*", sale_month())
        )
    sales_before = table.read()
    latest = incremental.latest_deliveries(read_table(spark, data_dir, "sales_feed"))
    corrections = materialize(latest.select(*SALES_SCHEMA.names, sale_month()))
    merge_into(table, corrections, ["sale_id"])

    rows_by_metric = {
        "rows_before": sales_before,
        "rows_removed": lookup(
            sales_before, corrections.select("sale_id"), ["sale_id"], "left_semi"
        ),
        "rows_added": corrections,
    }
    monthly_counts = [
        df.groupBy("month_start").agg(count("*").alias(name))
        for name, df in rows_by_metric.items()
    ]
    totals_after = (
        table.read()
        .groupBy("month_start")
        .agg(count("*").alias("rows_after"), total_net_amount())
    )
    row_counts = {
        name: coalesce(F.sum(name), lit(0)) for name in [*rows_by_metric, "rows_after"]
    }
    return (
        union_by_name([*monthly_counts, totals_after])
        .groupBy("month_start")
        .agg(
            *alias_columns(row_counts),
            (row_counts["rows_removed"] + row_counts["rows_added"] > 0).alias(
                "rewritten"
            ),
            F.max("total_net_amount").alias("total_net_amount"),
        )
    )


def daily_channel_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the daily channel summary for the dates affected by the feed, and return the full summary.

    Those dates are recomputed from the export and the feed, so the feed must contain all deliveries since the export.
    """
    sales = read_table(spark, data_dir, "raw_sales")
    summary = VersionedTable(
        spark, f"{resolve_zones(spark, root).curated}/daily_channel_summary"
    )
    if not summary.version():
        summary.replace(daily_channel_totals(sales))
    incremental.refresh_daily_summary(
        summary, sales, read_table(spark, data_dir, "sales_feed")
    )
    return summary.read()
