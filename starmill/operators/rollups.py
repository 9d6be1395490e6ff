"""Grouping set aggregations with exact distinct counts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from starmill.operators.frames import sum_columns


def rollup_grouping_sets(dims: Sequence[str]) -> list[Sequence[str]]:
    """Return every prefix of a dimension hierarchy, from empty to complete."""
    return [dims[:depth] for depth in range(len(dims) + 1)]


def cube_grouping_sets(dims: Sequence[str]) -> list[Sequence[str]]:
    """Return every subset of the dimensions."""
    return [
        grouping_set
        for size in range(len(dims) + 1)
        for grouping_set in combinations(dims, size)
    ]


def aggregate_grouping_sets(
    df: DataFrame,
    dims: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    sum_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Sum ``sum_cols`` and count distinct non-null IDs as ``members`` for each group of each grouping set.

    Dimensions outside a grouping set are null and have their bit set in ``rolled_up``, as in ``grouping_id``.

    ``cube`` with a distinct count shuffles every row once per grouping set. This repartitions by ``id_col`` once,
    then deduplicates all grouping sets within each partition. Pre-aggregate the input by ID and dimensions so that
    a hot key has at most one row per combination of dimension values.
    """
    bits = {dim: 1 << position for position, dim in enumerate(reversed(dims))}
    masks = [
        sum(bit for dim, bit in bits.items() if dim not in grouping_set)
        for grouping_set in grouping_sets
    ]
    # Rows are exploded after the shuffle, so AQE must not coalesce partitions based on their pre-explode size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, id_col)
        .withColumn("rolled_up", explode(lit(masks)))
        .withColumns(
            {
                dim: when(col("rolled_up").bitwiseAND(bit) == 0, col(dim))
                for dim, bit in bits.items()
            }
        )
        .groupBy("rolled_up", *dims, id_col)
        .agg(*sum_columns(*sum_cols))
        .groupBy("rolled_up", *dims)
        .agg(*sum_columns(*sum_cols), count(id_col).alias("members"))
    )
