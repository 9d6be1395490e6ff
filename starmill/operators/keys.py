"""Dense surrogate keys for tables of any size."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmill.functions import ColumnOrName, as_column, quoted
from starmill.sources.scratch import materialize_compactly

_ORIGIN = "_origin"
_RANGE = "_range"
_POSITION = "_position"
# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    *,
    start: int = 1,
    store: Callable[[DataFrame], DataFrame] = materialize_compactly,
) -> DataFrame:
    """Prepend a consecutive surrogate key beginning at ``start``, in ascending order with nulls last.

    A distributed sort range-partitions the rows. Each task numbers its own partition, offset by the row count of the
    preceding partitions. The sorted rows are materialized because range boundaries are sampled and would change on
    recomputation. This function is therefore eager, and its result is cheap to read repeatedly. Pass a custom
    ``store`` to optimize the layout for downstream use; any columns it adds are kept.

    Ties are broken by input partition ID. This distributes even a very large group of identical rows across
    partitions and, unlike a random salt, is stable across task retries. Rows that tie but are not identical may
    swap keys between runs, so order by all relevant columns.
    """
    input_cols = [quoted(name) for name in df.columns]
    sorted_df = df.withColumn(_ORIGIN, spark_partition_id()).orderBy(
        *(as_column(column).asc_nulls_last() for column in order_by), _ORIGIN
    )
    materialized = store(
        sorted_df.select(
            *input_cols,
            spark_partition_id().alias(_RANGE),
            monotonically_increasing_id().bitwiseAND(_POSITION_MASK).alias(_POSITION),
        )
    )
    output_cols = map(quoted, materialized.drop(_RANGE, _POSITION).columns)
    return materialized.select(
        (_range_offsets(materialized) + col(_POSITION) + start).alias(key), *output_cols
    )


def next_key(df: DataFrame, key: str) -> int:
    """Return the next available surrogate key: the current maximum plus one, or 1 if there are no keys."""
    return (df.agg(F.max(key)).first()[0] or 0) + 1


def _range_offsets(materialized: DataFrame) -> Column:
    """Return the offset of each row's range partition. Only one count per shuffle partition is collected."""
    if len(materialized.inputFiles()) <= 1:
        return lit(0)
    row_counts = dict(materialized.groupBy(_RANGE).count().collect())
    offsets = accumulate(
        (row_counts.get(range_id, 0) for range_id in range(max(row_counts, default=0))),
        initial=0,
    )
    return from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col(_RANGE)]
