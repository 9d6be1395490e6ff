"""Top-N selection, sampling and most frequent values per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, struct, xxhash64

from starmill.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ungrouped, optionally numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in each task before
    the shuffle, so a skewed group is never sent to one task in full.
    """
    if not group_by and rank_col is None:
        return df.orderBy(*order_by).limit(n)
    row_number_col = rank_col or "_place"
    ranked_df = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return ranked_df.filter(col(row_number_col) <= n).drop("_place")


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, n: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``n`` distinct IDs per group, numbered from 1 in ``draw_no``.

    IDs are ordered by a seeded hash, so the sample is independent of input order and partitioning.
    ``population`` is the group's distinct ID count. Rows with a null group or ID are ignored.
    """
    ids = df.select(group_col, id_col).dropna().distinct()
    sampled_df = top_n_per_group(
        ids, [group_col], [xxhash64(lit(seed), group_col, id_col), id_col], n, "draw_no"
    )
    group_sizes = ids.groupBy(group_col).agg(count("*").alias("population"))
    return sampled_df.join(group_sizes, group_col).select(
        group_col, "draw_no", id_col, "population"
    )


def most_frequent_per_group(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by the smallest value.

    Unlike ``mode``, this never holds all of a group's value counts in one aggregation buffer.
    """
    counts = df.dropna(subset=[value_col]).groupBy(group_col, value_col).count()
    return counts.groupBy(group_col).agg(
        F.min(struct(-col("count"), value_col))[value_col].alias(output_col)
    )
