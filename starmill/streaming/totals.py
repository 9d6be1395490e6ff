"""Streaming aggregations: daily channel totals, sliding windows per store, hourly data quality and visit sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, window
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.conditions import all_not_null
from starmill.functions.dates import hour_start
from starmill.functions.money import TOTAL, net_amount
from starmill.operators.frames import sum_columns
from starmill.operators.merge import MergedTable, merge_into
from starmill.operators.sessions import merge_sessions
from starmill.retail.sales import (
    count_master_ids,
    daily_channel_totals,
    is_member,
    is_orphan,
    total_net_amount,
    with_master_matches,
)
from starmill.retail.tables import TIMESTAMP, MasterTables
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable, partition_by_day
from starmill.streaming.batches import (
    for_each_batch,
    for_each_new_delivery,
    upsert_aggregate,
)

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"
SESSION_KEY = ["customer_id", "store_id"]
SESSION_GAP_SECONDS = 30 * 60
# An hour is flagged when its share of faulty rows exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 5
REQUIRED_SALE_COLUMNS = (
    "sale_id",
    "order_datetime",
    "quantity",
    "unit_price",
    "discount",
)


def track_daily_channel_totals(
    sales: DataFrame, totals: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain net revenue, units and transaction counts per date and channel."""
    return upsert_aggregate(
        daily_channel_totals(sales), ["sale_date", "channel"], totals, checkpoint
    )


def store_windows_at(spark: SparkSession, path: str) -> MergedTable:
    """Open the target table for ``track_store_windows``."""
    keys = ["store_id", "window_start"]

    def sum_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*keys).agg(*sum_columns("deliveries", "total_net_amount"))

    return MergedTable(
        spark,
        path,
        partition_by_day("window_start"),
        keys,
        sum_totals,
        search=lambda changes: False,
    )


def track_store_windows(
    feed: DataFrame, windows: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain delivery counts and revenue per store over one-hour windows that slide every 15 minutes."""

    def aggregate_batch(deliveries: DataFrame, batch_id: int) -> None:
        totals = (
            deliveries.groupBy(
                "store_id", window("order_datetime", WINDOW_LENGTH, WINDOW_STEP)
            )
            .agg(count("*").alias("deliveries"), total_net_amount())
            .select(
                "store_id",
                col("window.start").alias("window_start"),
                "deliveries",
                "total_net_amount",
            )
        )
        windows.merge(totals, batch_id)

    return for_each_new_delivery(
        feed.filter(all_not_null("store_id", "order_datetime")),
        checkpoint,
        aggregate_batch,
    )


def monitor_quality(
    feed: DataFrame, masters: MasterTables, metrics: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain counts of incomplete and orphan rows per arrival hour, with an ``alert`` flag."""
    known_ids = count_master_ids(masters)
    is_incomplete = ~all_not_null(*REQUIRED_SALE_COLUMNS)
    conditions = {
        "feed_rows": lit(True),
        "incomplete_rows": is_incomplete,
        "orphan_rows": is_orphan(),
        "faulty_rows": is_incomplete | is_orphan(),
    }

    def sum_by_hour(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("hour_start").agg(*sum_columns(*conditions))
        return totals.withColumn(
            "alert", col("faulty_rows") * ALERT_RATE_DENOMINATOR > col("feed_rows")
        )

    def aggregate_batch(deliveries: DataFrame, batch_id: int) -> None:
        counts = with_master_matches(deliveries, known_ids).select(
            hour_start("received_at").alias("hour_start"),
            *(
                condition.cast("long").alias(name)
                for name, condition in conditions.items()
            ),
        )
        merge_into(
            metrics,
            materialize(sum_by_hour(counts), metrics.spark),
            ["hour_start"],
            combine=sum_by_hour,
            batch_id=batch_id,
        )

    return for_each_batch(feed, checkpoint, aggregate_batch)


def visits_at(spark: SparkSession, path: str) -> MergedTable:
    """Open the target table for ``track_visits``."""

    def build_merge_filter(new_visits: DataFrame) -> Column:
        gap = make_dt_interval(secs=lit(SESSION_GAP_SECONDS))
        (lower_bound,) = new_visits.agg(
            (F.min("visit_start") - gap).cast("string")
        ).first()
        return col("visit_end") >= lit(lower_bound).cast(TIMESTAMP)

    return MergedTable(
        spark,
        path,
        partition_by_day("visit_start"),
        SESSION_KEY,
        _merge_visits,
        build_merge_filter,
    )


def track_visits(
    sales: DataFrame, visits: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Sessionize sales into visits per member and store. A late-arriving sale can merge two visits.

    ``session_window`` requires a watermark and would drop that sale, so the visits table is used as the state instead.
    """
    spans = sales.filter(
        is_member() & all_not_null("store_id", "order_datetime")
    ).select(
        *SESSION_KEY,
        col("order_datetime").alias("visit_start"),
        col("order_datetime").alias("visit_end"),
        lit(1).alias("sale_rows"),
        net_amount().cast(TOTAL).alias("total_net_amount"),
    )
    return for_each_batch(
        spans,
        checkpoint,
        lambda batch_df, batch_id: visits.merge(_merge_visits(batch_df), batch_id),
    )


def _merge_visits(spans: DataFrame) -> DataFrame:
    measure_columns = ["sale_rows", "total_net_amount"]
    return merge_sessions(
        spans,
        SESSION_KEY,
        "visit_start",
        "visit_end",
        measure_columns,
        SESSION_GAP_SECONDS,
    )
