"""Slowly changing attributes: validity periods, point-in-time lookups and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, last, lit, struct, when

from starmill.functions.dates import date_of
from starmill.operators.dedup import keep_latest
from starmill.operators.frames import explode_records, union_by_name
from starmill.operators.joins import lookup
from starmill.operators.windows import SlicedWindow
from starmill.sources.scratch import materialize

_STATE = "_state"
_DAY = "_day"
_CHANGE_DAY = "_change_day"


def validity_periods(
    versions: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history without gaps or overlaps from versions unique by key and ``valid_from``.

    A null ``valid_from`` means an unbounded start. Versions that change no tracked column are dropped. The rest get
    a ``version_no`` starting at 1, an exclusive ``valid_to`` and an ``is_current`` flag.
    """
    window = SlicedWindow(
        [key], order_by=["valid_from"], slice_by=date_of("valid_from")
    )
    lagged = window.with_previous(versions, "previous", *tracked_cols)
    changes = materialize(
        lagged.filter(~struct(*tracked_cols).eqNullSafe(col("previous"))).drop(
            "previous"
        )
    )
    numbered = window.with_sums(changes, {"versions": lit(1)})
    return window.with_next(numbered, "next", "valid_from").select(
        key,
        col("versions_so_far").cast("int").alias("version_no"),
        *tracked_cols,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def aggregate_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Partially aggregate events by key, date and the version valid at event time, adding that version's columns.

    ``versions`` has one row per key and ``valid_from``, where null means an unbounded start. Events without a version
    get nulls. Only the date part of the returned ``timestamp_col`` is meaningful, and the caller must perform the
    final aggregation.

    Events and versions are unioned and forward-filled rather than range-joined. On most days a key does not change:
    its events collapse to one row per such day, and those rows share a window partition. Each day with a change gets
    its own partition. A partition therefore holds at most one row per day for a key, or a single day of its rows.
    """
    attributes = [name for name in versions.columns if name not in (key, "valid_from")]
    changes = materialize(
        versions.dropna(subset=[key]).select(
            key,
            col("valid_from").alias(timestamp_col),
            date_of("valid_from").alias(_CHANGE_DAY),
            struct(*attributes).alias(_STATE),
        )
    )
    change_days = (
        changes.select(key, col(_CHANGE_DAY).alias(_DAY), _CHANGE_DAY)
        .dropna()
        .distinct()
    )
    group_time = when(
        col(_CHANGE_DAY).isNull(), col(_DAY).cast("timestamp_ntz")
    ).otherwise(col(timestamp_col))
    aggregated = (
        lookup(
            events.withColumn(_DAY, date_of(timestamp_col)),
            change_days,
            [key, _DAY],
            "left",
        )
        .groupBy(key, _CHANGE_DAY, group_time.alias(timestamp_col))
        .agg(*aggregates)
    )
    is_event = col(_STATE).isNull()
    window = (
        Window.partitionBy(key, _CHANGE_DAY)
        .orderBy(timestamp_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(
            [
                aggregated,
                changes.dropna(subset=[_CHANGE_DAY]),
                _day_boundary_states(changes, key, timestamp_col),
            ]
        )
        .withColumn("_in_force", last(_STATE, ignorenulls=True).over(window))
        .filter(is_event)
        .select(*aggregated.drop(_CHANGE_DAY).columns, "_in_force.*")
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compare two snapshots with unique keys, returning one row per key and differing column, with values as strings.

    A key missing from one snapshot has null values on that side and is ``added`` or ``removed``, not ``changed``.
    """
    columns = [name for name in new_df.columns if name != key]
    before, after = col("before"), col("after")
    joined = old_df.select(key, struct(*columns).alias("before")).join(
        new_df.select(key, struct(*columns).alias("after")), key, "full"
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    unpivoted_cols = explode_records(
        {
            "column_name": lit(name),
            "change_type": change_type,
            "old_value": before[name].cast("string"),
            "new_value": after[name].cast("string"),
        }
        for name in columns
    )
    diffs = joined.filter(~before.eqNullSafe(after)).select(key, unpivoted_cols)
    return diffs.filter(~col("old_value").eqNullSafe(col("new_value")))


def _day_boundary_states(changes: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Return each change day's opening state, and its closing state for the following days without changes."""
    end_of_day = keep_latest(changes, [key, _CHANGE_DAY], [timestamp_col])
    daily_states = end_of_day.withColumn(
        "_opening", lag(_STATE).over(Window.partitionBy(key).orderBy(_CHANGE_DAY))
    )
    closing_record = {
        _CHANGE_DAY: lit(None),
        timestamp_col: timestamp_col,
        _STATE: _STATE,
    }
    opening_record = {
        _CHANGE_DAY: _CHANGE_DAY,
        timestamp_col: lit(None),
        _STATE: "_opening",
    }
    return daily_states.select(
        key, explode_records([closing_record, opening_record])
    ).dropna(subset=[_STATE])
