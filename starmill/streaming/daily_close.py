"""Daily close: finalize each day's sales totals."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starmill.concurrency import run_concurrently
from starmill.functions.conditions import holds
from starmill.functions.dates import date_of
from starmill.retail.sales import daily_channel_totals
from starmill.sources.versioned import VersionedTable
from starmill.streaming.batches import for_each_new_delivery

ALLOWED_LATENESS_DAYS = 2


@dataclass(frozen=True)
class DailyBooks:
    """The output and state tables of the daily close."""

    closed_days: VersionedTable
    """Final totals per date and channel. Append-only."""
    open_sales: VersionedTable
    """Buffered deliveries for days that are still open."""
    backfill: VersionedTable
    """Deliveries excluded from the daily close, stored as received with a ``reason`` column."""

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "DailyBooks":
        """Open the three tables under ``folder``."""
        return cls(
            *(
                VersionedTable(spark, f"{folder}/{name}")
                for name in ("closed_days", "open_sales", "backfill")
            )
        )


def close_days(
    feed: DataFrame,
    tables: DailyBooks,
    checkpoint: str,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> DataStreamWriter:
    """Finalize each day's totals once a delivery arrives more than ``allowed_lateness_days`` after the day ends.

    Sales that are ``late`` (their day is closed), ``undated``, or dated more than the allowed lateness ``ahead`` are
    routed to the backfill table, which bounds the state to twice the allowed lateness. Progress is measured by
    ``received_at``. An event-time watermark would silently drop late rows, and a single POS terminal with a fast
    clock would close the day early for all stores.

    Deliveries are deduplicated first, so each ``delivery_id`` is accounted for in exactly one of the three tables,
    even if it is redelivered after its day has closed.
    """
    sold_on = date_of("order_datetime")
    received_on = date_of("received_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if tables.open_sales.holds_batch(batch_id):
            return
        previous_cutoff = _date(tables.open_sales.notes().get("closed_through"))
        cutoff_at_arrival = greatest(
            previous_cutoff, date_sub(received_on, allowed_lateness_days + 1)
        )
        reason = (
            when(sold_on.isNull(), "undated")
            .when(sold_on <= cutoff_at_arrival, "late")
            .when(sold_on > date_add(received_on, allowed_lateness_days), "ahead")
        )
        (closed_through,) = batch_df.agg(
            greatest(previous_cutoff, F.max(cutoff_at_arrival)).cast("string")
        ).first()

        pending_sales = batch_df.filter(reason.isNull())
        if tables.open_sales.version():
            pending_sales = tables.open_sales.read().unionByName(pending_sales)
        is_closed = holds(sold_on <= _date(closed_through))
        totals = daily_channel_totals(pending_sales.filter(is_closed))
        backfill_sales = batch_df.withColumn("reason", reason).filter(
            col("reason").isNotNull()
        )
        run_concurrently(
            feed.sparkSession,
            {
                "closed_days": lambda: tables.closed_days.append(
                    totals, batch_id=batch_id
                ),
                "backfill": lambda: tables.backfill.append(
                    backfill_sales, batch_id=batch_id
                ),
            },
        )
        # Commit the state last so that a retried batch starts from the same state.
        tables.open_sales.replace(
            pending_sales.filter(~is_closed),
            notes={"closed_through": closed_through},
            batch_id=batch_id,
        )

    return for_each_new_delivery(feed, checkpoint, process_batch)


def _date(date_string: str | None) -> Column:
    return lit(date_string).cast("date")
