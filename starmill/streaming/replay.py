"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from starmill.sources.files import Location
from starmill.streaming.batches import run_available_now

NUM_DELIVERIES = 3
BATCH_BYTES = 64 << 30


class Replay:
    """Splits a table by timestamp into similarly sized deliveries, written one at a time to a new landing directory."""

    def __init__(self, rows: DataFrame, time_column: str, landing_dir: str) -> None:
        folder = Location(rows.sparkSession, landing_dir)
        if folder.exists():
            raise FileExistsError(
                f"{landing_dir} exists, and replaying into it again would deliver every row twice"
            )
        self._rows = rows
        self._landing = folder.make_folder().uri
        self._periods = _periods(rows, time_column)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the landing directory as a stream with the table's schema.

        Files that do not fit within ``batch_bytes`` are deferred to the next micro-batch.
        """
        reader = self._rows.sparkSession.readStream.option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.schema(self._rows.schema).parquet(self._landing)

    def land(self, delivery_index: int) -> None:
        """Write the delivery at the given zero-based index to the landing directory."""
        self._rows.filter(self._periods[delivery_index]).write.mode("append").parquet(
            self._landing
        )


def run_replay(writer: DataStreamWriter, *replays: Replay) -> None:
    """Write and process each delivery in order. The job stops after each one and resumes from its checkpoint."""
    for delivery_index in range(NUM_DELIVERIES):
        for replay in replays:
            replay.land(delivery_index)
        run_available_now(writer)


def _periods(rows: DataFrame, time_column: str) -> list[Column]:
    """Build one time range filter per delivery. Each row matches exactly one, and null timestamps match the first."""
    timestamp = col(time_column)
    probabilities = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
    (quantiles,) = rows.agg(
        percentile_approx(timestamp, probabilities, 100).cast("array<string>")
    ).first()
    bounds = [
        lit(quantile).cast("timestamp_ntz")
        for quantile in quantiles or [None] * len(probabilities)
    ]
    inner_ranges = [
        (timestamp > lower) & (timestamp <= upper) for lower, upper in pairwise(bounds)
    ]
    return [
        timestamp.isNull() | (timestamp <= bounds[0]),
        *inner_ranges,
        timestamp > bounds[-1],
    ]
