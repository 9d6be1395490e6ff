"""Deduplicate to one complete row per key, selected by an explicit ordering.

These operators use aggregations rather than window functions: each task shuffles only one candidate per key, so a
skewed key costs no more than any other. Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from starmill.functions import ColumnOrName, as_column, quoted
from starmill.operators.joins import fits_broadcast, split_by_keys

_SELECTED_ROW = "_winner"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    *,
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then all other columns, ascending with nulls last.

    ``summaries`` are named aggregates over all rows of the key, appended as columns.
    """
    sort_columns = {
        column if isinstance(column, str) else f"_order_{position}": as_column(column)
        for position, column in enumerate(order_by)
    }
    sort_columns |= {name: col(quoted(name)) for name in df.columns if name not in keys}
    # The sort key contains every non-key column, so the row can be rebuilt from it.
    nulls_last = [
        part
        for name, column in sort_columns.items()
        for part in (column.isNull().alias(f"_no_{name}"), column.alias(name))
    ]
    return _deduplicate(df, keys, F.min(struct(*nulls_last)), summaries)


def keep_first_mostly_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``keep_first`` to materialized data with few duplicates, shuffling full rows only for duplicate keys."""
    if fits_broadcast(df):
        return keep_first(df, keys)
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_copies")).filter(col("_copies") > 1)
    )
    duplicate_rows, unique_rows = split_by_keys(df, duplicate_keys.select(*keys))
    return unique_rows.unionByName(keep_first(duplicate_rows, keys))


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[ColumnOrName],
    *,
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Keep the latest row per key, ordered by ``version_columns``. Null versions are treated as the oldest."""
    values = struct(*(quoted(name) for name in df.columns if name not in keys))
    return _deduplicate(df, keys, max_by(values, struct(*version_columns)), summaries)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    summaries: Sequence[Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_selector.alias(_SELECTED_ROW), *summaries)
    row_columns = [
        name if name in keys else col(_SELECTED_ROW)[name].alias(name)
        for name in df.columns
    ]
    return aggregated.select(*row_columns, *aggregated.columns[len(keys) + 1 :])
