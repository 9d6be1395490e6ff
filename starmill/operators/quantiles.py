"""Exact ranks and quantiles, computed from histograms to avoid collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, floor, lit, when

from starmill.operators.frames import explode_records
from starmill.operators.windows import SlicedWindow


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], column: str, *, slice_width: int
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null value of a numeric column.

    ``value_rows`` is the value's frequency, ``rows_so_far`` the cumulative count including that value, and
    ``rows_in_all`` the group total. Each value range of width ``slice_width`` is processed by a single task.
    """
    histogram = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(count("*").alias("value_rows"))
    )
    window = SlicedWindow(
        group_by,
        order_by=[column],
        slice_by=floor(col(column).cast("double") / slice_width),
    )
    return window.with_sums(histogram, {"rows": col("value_rows")})


def percentile(column: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    return F.min(
        when(col("rows_so_far") * 100 >= col("rows_in_all") * percent, col(column))
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int, *, slice_width: int
) -> DataFrame:
    """Score each measure from 1 to ``num_buckets`` by the exact fraction of rows with a strictly lower value.

    Ties get the same score. Only the bucket thresholds are collected to the driver, and rows are then scored
    without a sort or a join.
    """
    long_df = df.select(
        explode_records(
            {"score": lit(name), "value": measure} for name, measure in measures.items()
        )
    )
    rows_below = col("rows_so_far") - col("value_rows")
    threshold_exprs = [
        F.min(when(rows_below * num_buckets >= col("rows_in_all") * i, col("value")))
        for i in range(1, num_buckets)
    ]
    histogram = cumulative_histogram(
        long_df, ["score"], "value", slice_width=slice_width
    )
    thresholds = dict(
        histogram.groupBy("score").agg(array_compact(array(*threshold_exprs))).collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (measure >= threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                lit(1),
            )
            for name, measure in measures.items()
        }
    )
