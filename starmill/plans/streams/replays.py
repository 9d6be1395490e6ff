"""Each job replays its input tables as streams, restarting between batches, and returns its output table.

Repeating a replay under the same root is rejected. After a replay, the streaming job can resume from the
same checkpoint to process live files.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.routing import Intake
from starmill.retail import incremental
from starmill.retail.sales import assign_surrogate_keys
from starmill.retail.tables import SALES_SCHEMA, read_masters, read_table
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import resolve_zones
from starmill.streaming.daily_close import DailyBooks, close_days
from starmill.streaming.early_sales import (
    early_sales_at,
    open_first_records_table,
    buffer_early_sales,
)
from starmill.streaming.loads import load_fact, upsert_customers, upsert_sales
from starmill.streaming.replay import Replay, run_replay
from starmill.streaming.totals import (
    monitor_quality,
    store_windows_at,
    track_daily_channel_totals,
    track_store_windows,
    track_visits,
    visits_at,
)

# The timestamp column that determines each table's arrival order during a replay.
ARRIVAL_COLUMNS = {
    "raw_sales": "order_datetime",
    "sales_feed": "received_at",
    "customer_updates": "changed_at",
}


class _Workspace:
    """Landing, checkpoint and output paths for a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, root: str | None, job: str
    ) -> None:
        zones = resolve_zones(spark, root)
        self._spark = spark
        self._data_dir = data_dir
        self._landing = f"{zones.raw}/{job}"
        self.checkpoint = f"{zones.staging}/{job}_checkpoint"
        self.result = f"{zones.curated}/{job}"

    def replay(self, table_name: str) -> Replay:
        """Create a replay of an input table into its own landing directory."""
        df = read_table(self._spark, self._data_dir, table_name)
        return Replay(df, ARRIVAL_COLUMNS[table_name], f"{self._landing}/{table_name}")


def stream_fact_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each valid sales feed record into the fact table exactly once, with its dimension keys."""
    workspace = _Workspace(spark, data_dir, root, "delivered_fact_sales")
    feed = workspace.replay("sales_feed")
    fact_intake = Intake.at(spark, workspace.result)
    dimension_keys = assign_surrogate_keys(
        read_masters(spark, data_dir), f"{workspace.result}_keys"
    )
    run_replay(
        load_fact(feed.stream(), dimension_keys, fact_intake, workspace.checkpoint),
        feed,
    )
    return fact_intake.accepted.read()


def stream_sales_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the sales feed and return the latest version of each sale with its delivery metadata."""
    workspace = _Workspace(spark, data_dir, root, "delivered_sales")
    feed = workspace.replay("sales_feed")
    sales = incremental.current_sales_at(spark, workspace.result)
    run_replay(upsert_sales(feed.stream(), sales, workspace.checkpoint), feed)
    return sales.read().select(*SALES_SCHEMA.names, "delivery_id", "received_at")


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Initialise the customer dimension from the export, then upsert the stream of customer updates."""
    workspace = _Workspace(spark, data_dir, root, "live_customers")
    updates = workspace.replay("customer_updates")
    dimension = incremental.live_customers_at(spark, workspace.result)
    incremental.init_customer_dimension(
        dimension.base, read_table(spark, data_dir, "raw_customers")
    )
    run_replay(
        upsert_customers(updates.stream(), dimension, workspace.checkpoint), updates
    )
    return incremental.read_customer_dimension(dimension)


def stream_daily_channel(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally aggregate net revenue, units and transactions by date and channel from the sales stream."""
    workspace = _Workspace(spark, data_dir, root, "live_daily_channel")
    sales = workspace.replay("raw_sales")
    totals = VersionedTable(spark, workspace.result)
    run_replay(
        track_daily_channel_totals(sales.stream(), totals, workspace.checkpoint), sales
    )
    return totals.read()


def stream_store_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate feed record counts and revenue per store over one-hour event-time windows sliding every 15 minutes."""
    workspace = _Workspace(spark, data_dir, root, "store_windows")
    feed = workspace.replay("sales_feed")
    window_totals = store_windows_at(spark, workspace.result)
    run_replay(
        track_store_windows(feed.stream(), window_totals, workspace.checkpoint), feed
    )
    return window_totals.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count incomplete and orphan feed records per arrival hour, flagging hours where more than 20% are invalid."""
    workspace = _Workspace(spark, data_dir, root, "feed_quality")
    feed = workspace.replay("sales_feed")
    hourly_metrics = VersionedTable(spark, workspace.result)
    run_replay(
        monitor_quality(
            feed.stream(),
            read_masters(spark, data_dir),
            hourly_metrics,
            workspace.checkpoint,
        ),
        feed,
    )
    return hourly_metrics.read()


def stream_customer_visits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionise sales into visits per loyalty member and store, using a 30-minute inactivity gap."""
    workspace = _Workspace(spark, data_dir, root, "visits")
    sales = workspace.replay("raw_sales")
    visits = visits_at(spark, workspace.result)
    run_replay(track_visits(sales.stream(), visits, workspace.checkpoint), sales)
    return visits.read()


def stream_early_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Buffer feed records for customers missing from the export and report whether the customer arrived in time."""
    workspace = _Workspace(spark, data_dir, root, "early_sales")
    feed = workspace.replay("sales_feed")
    updates = workspace.replay("customer_updates")
    early_sales = early_sales_at(spark, workspace.result)
    first_records = open_first_records_table(spark, f"{workspace.result}_customers")
    customers = read_table(spark, data_dir, "raw_customers")
    job = buffer_early_sales(
        feed.stream(),
        updates.stream(),
        customers,
        early_sales,
        first_records,
        workspace.checkpoint,
    )
    run_replay(job, feed, updates)
    return early_sales.read()


def stream_daily_close(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return final channel totals for each closed day. Sales arriving after the close go to the backfill table."""
    workspace = _Workspace(spark, data_dir, root, "daily_close")
    feed = workspace.replay("sales_feed")
    close_tables = DailyBooks.at(spark, workspace.result)
    run_replay(close_days(feed.stream(), close_tables, workspace.checkpoint), feed)
    return close_tables.closed_days.read()
