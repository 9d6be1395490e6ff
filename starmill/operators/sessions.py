"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval

from starmill.functions.dates import time_slot
from starmill.operators.frames import sum_columns


def merge_sessions(
    df: DataFrame,
    group_by: Sequence[str],
    start_col: str,
    end_col: str,
    sum_cols: Sequence[str],
    gap_seconds: int,
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most ``gap_seconds`` apart, summing ``sum_cols``.

    Events are zero-length intervals, so existing sessions can be merged with late-arriving events. Intervals that
    start in the same ``gap_seconds`` time bucket always share a session and are pre-aggregated before the shuffle.
    This leaves one row per group and bucket, regardless of the number of events.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *sum_columns(*sum_cols),
    ]
    time_buckets = df.groupBy(
        *group_by, time_slot(start_col, gap_seconds).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*group_by).orderBy("_slot")
    gap = make_dt_interval(secs=lit(gap_seconds))
    session_expiry = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    return (
        time_buckets.withColumn("_opens", col(start_col) > session_expiry)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*group_by, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
