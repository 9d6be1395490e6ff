"""Micro-batch processing helpers built on ``foreachBatch``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.dates import date_of
from starmill.operators.joins import unmatched_groups
from starmill.operators.merge import merge_into
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.versioned import VersionedTable, partition_by_month

BatchHandler = Callable[[DataFrame, int], None]


def for_each_batch(
    stream: DataFrame, checkpoint: str, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID, then delete the scratch tables it created.

    An interrupted batch is retried on restart, so every write must pass the batch ID to be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def for_each_new_delivery(
    feed: DataFrame, checkpoint: str, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``for_each_batch``, but deduplicate by ``delivery_id``, no matter how late a duplicate arrives.

    Without a watermark, ``dropDuplicates`` would accumulate unbounded state, and it shuffles all copies of a row to
    one task. Processed IDs are instead stored in a table under the checkpoint directory. A redelivery keeps its
    original ``received_at``, so each batch is checked only against IDs received on the same dates.
    """
    seen_ids = VersionedTable(
        feed.sparkSession,
        f"{checkpoint}/seen_deliveries",
        partition_by_month("received_on"),
    )
    received_on = date_of("received_at").alias("received_on")

    def process_new_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        if seen_ids.holds_batch(batch_id):
            return
        deliveries = batch_df.distinct()
        if seen_ids.version():
            days = [day for (day,) in batch_df.select(received_on).distinct().collect()]
            seen_df = seen_ids.read([day.replace(day=1)] for day in days).filter(
                col("received_on").isin(days)
            )
            deliveries = unmatched_groups(deliveries, seen_df, "delivery_id")
        deliveries = materialize(deliveries, seen_ids.spark)
        handler(deliveries, batch_id)
        # Commit the IDs last so that a retried batch treats the same deliveries as new.
        seen_ids.append(
            deliveries.select("delivery_id", received_on), batch_id=batch_id
        )

    return for_each_batch(feed, checkpoint, process_new_deliveries)


def upsert_aggregate(
    totals: DataFrame, keys: Sequence[str], table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Keep ``table`` in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(table, materialize(batch_df, table.spark), keys, batch_id=batch_id)

    return for_each_batch(totals, checkpoint, merge_batch).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming job from its checkpoint until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
