"""Collect a job's shuffle row counts from the executed plans of its DataFrames."""

import re
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

from pyspark.sql import DataFrame

# Shuffled rows of at least this size contain more than a few key columns.
WIDE_ROW_BYTES = 100

_SHUFFLE_STAGE_PATTERN = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
)
_BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


class ShuffleMetrics:
    """Running totals of all shuffled ``rows`` and of the ``wide_rows`` among them."""

    def __init__(self) -> None:
        self.rows = self.wide_rows = 0
        self._lock = Lock()

    def add(self, df: DataFrame) -> DataFrame:
        """Execute the DataFrame, add its shuffle row counts to the totals and return it unchanged."""
        probe_df = df.alias("probe")
        probe_df.collect()
        with self._lock, redirect_stdout(StringIO()) as plan:
            probe_df.explain("formatted")
            for size, unit, row_count in _SHUFFLE_STAGE_PATTERN.findall(
                plan.getvalue()
            ):
                self.rows += float(row_count)
                if float(size) * _BYTES_PER_UNIT[unit] >= WIDE_ROW_BYTES * float(
                    row_count
                ):
                    self.wide_rows += float(row_count)
        return df
