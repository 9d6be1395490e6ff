"""Gap filling and rolling baselines for daily time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from starmill.sources.scratch import materialize


def fill_missing_dates(
    daily_df: DataFrame, group_by: Sequence[str], date_col: str
) -> DataFrame:
    """Add a row with null measures for each missing date between a group's first and last dates.

    ``daily_df`` must have one row per group and date, so group size is bounded by the date range.
    """
    measures = [name for name in daily_df.columns if name not in (*group_by, date_col)]
    next_date = lead(date_col).over(Window.partitionBy(*group_by).orderBy(date_col))
    date_ranges = daily_df.withColumn(
        "_until", coalesce(date_sub(next_date, 1), col(date_col))
    )
    filled_df = date_ranges.withColumn("_date", explode(sequence(date_col, "_until")))
    is_original = col("_date") == col(date_col)
    return filled_df.select(
        *group_by,
        col("_date").alias(date_col),
        *(when(is_original, col(name)).alias(name) for name in measures),
    )


def with_baselines(
    daily_df: DataFrame, date_col: str, baselines: Mapping[str, str], lookback_days: int
) -> DataFrame:
    """Return each date in the input's range with its counts and their sums over the preceding ``lookback_days``.

    ``baselines`` maps each rolling sum's output name to its count column. Missing dates count as 0.
    """
    daily_df = materialize(daily_df)
    date_spine = daily_df.agg(
        explode(sequence(F.min(date_col), F.max(date_col))).alias(date_col)
    )
    is_same_day = col("_ahead") == 0
    rolling_sums = (
        daily_df.withColumn("_ahead", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add(date_col, "_ahead").alias(date_col))
        .agg(
            *(
                F.sum(when(is_same_day, col(count_col))).alias(count_col)
                for count_col in baselines.values()
            ),
            *(
                F.sum(when(~is_same_day, col(count_col))).alias(name)
                for name, count_col in baselines.items()
            ),
        )
    )
    return date_spine.join(rolling_sums, date_col, "left").fillna(0)
