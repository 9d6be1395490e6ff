"""Build and update dimension tables, and map between natural and surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from starmill.functions import ColumnOrName
from starmill.functions.dates import calendar_attributes, date_key, date_of
from starmill.operators.dedup import keep_first, keep_latest
from starmill.operators.frames import alias_columns, union_with_label, union_by_name
from starmill.operators.joins import lookup, lookup_each, unmatched_groups
from starmill.operators.keys import add_surrogate_key, next_key
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable

UNKNOWN_KEY = 0

_PRECEDENCE = "_precedence"


def build_dimension(
    source: DataFrame, surrogate_key: str, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Select and alias the dimension columns, and add a surrogate key ordered by them.

    Rows are not deduplicated: duplicate natural keys should fail the quality gate rather than be dropped silently.
    """
    return add_surrogate_key(
        source.select(*alias_columns(columns)), surrogate_key, list(columns)
    )


def extend_calendar(
    calendar: DataFrame, events: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return one row per ``date_key`` found in the supplied calendar or the events.

    Supplied rows are used as is and take precedence over derived rows. Among duplicates, the smallest row is kept.
    """
    event_dates = (
        events.select(date_of(timestamp_col).alias("full_date")).dropna().distinct()
    )
    derived = event_dates.select(*alias_columns(calendar_attributes("full_date")))
    candidates = union_with_label(
        {1: calendar.select(*derived.columns), 2: derived}, _PRECEDENCE
    )
    return keep_first(candidates, ["date_key"]).drop(_PRECEDENCE)


def build_date_dimension(
    calendar: DataFrame, events: DataFrame, timestamp_col: str
) -> DataFrame:
    """Extend the calendar with the event dates and assign ``date_sk`` in date order."""
    return add_surrogate_key(
        extend_calendar(calendar, events, timestamp_col), "date_sk", ["date_key"]
    )


def number_members(
    source: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign surrogate keys to the distinct non-null natural keys, in ascending order."""
    return add_surrogate_key(
        source.select(natural_key).dropna().distinct(), surrogate_key, [natural_key]
    )


def number_new_members(
    members: DataFrame, source: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Assign the next surrogate keys to the distinct non-null natural keys missing from ``members``."""
    new_members = unmatched_groups(
        source.select(natural_key).dropna().distinct(), members, natural_key
    )
    return add_surrogate_key(
        new_members,
        surrogate_key,
        [natural_key],
        start=next_key(members, surrogate_key),
    )


def register_members(
    registry: VersionedTable, source: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Persist the next surrogate keys for new natural keys in the registry, and return the full key mapping."""
    if registry.version():
        registry.append(
            number_new_members(registry.read(), source, natural_key, surrogate_key)
        )
    else:
        registry.replace(number_members(source, natural_key, surrogate_key))
    return registry.read()


def resolve_key(
    facts: DataFrame,
    column: str,
    dim: DataFrame,
    natural_key: str,
    surrogate_key: str,
    *,
    null_safe: bool = False
) -> DataFrame:
    """Add the dimension's surrogate key using an inner ``lookup`` of the fact column against the natural key."""
    return lookup(
        facts,
        dim.select(col(natural_key).alias(column), surrogate_key),
        [column],
        null_safe=null_safe,
    )


def resolve_date_key(
    facts: DataFrame, timestamp_col: str, date_dim: DataFrame
) -> DataFrame:
    """Add the ``date_sk`` for each fact's timestamp. Facts without a matching date are dropped."""
    keyed = facts.withColumn("date_key", date_key(timestamp_col))
    return resolve_key(keyed, "date_key", date_dim, "date_key", "date_sk").drop(
        "date_key"
    )


def star_join(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], *, in_buckets: bool = False
) -> DataFrame:
    """Join the facts to each dimension using ``lookup_each``. ``dimensions`` is keyed by surrogate key column."""
    return lookup_each(facts, dimensions, in_buckets=in_buckets)


def changed_members(
    dim: DataFrame,
    changes: DataFrame,
    natural_key: str,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert into a dimension to bring its members to their latest versions (SCD Type 1).

    Existing members keep their surrogate ``key``, and new members get the next keys in natural key order. The
    dimension also stores the ``order_by`` version columns, so a change that arrives after a newer one is ignored.
    """
    latest = materialize(
        keep_latest(changes.dropna(subset=[natural_key]), [natural_key], order_by)
    )
    existing = dim.select(natural_key, key, struct(*order_by).alias("_stored_version"))
    updates = (
        existing.join(latest, natural_key)
        .filter(struct(*order_by) > col("_stored_version"))
        .drop("_stored_version")
    )
    # Filter to the changed keys first, so the dimension is scanned rather than shuffled when there are few changes.
    inserts = latest.join(
        existing.join(latest, natural_key, "left_semi"), natural_key, "left_anti"
    )
    return add_surrogate_key(
        inserts, key, [natural_key], start=next_key(dim, key)
    ).unionByName(updates)


def infer_members(
    members: DataFrame, facts: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add inferred and unknown members so every fact matches exactly one, and label each member's ``origin``.

    Natural keys found only in the facts get the next surrogate keys. A single member with a null natural key gets
    ``UNKNOWN_KEY``.
    """
    inferred = number_new_members(members, facts, natural_key, surrogate_key)
    unknown = members.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(surrogate_key)
    members_by_origin = {"master": members, "inferred": inferred, "unknown": unknown}
    return union_by_name(
        df.withColumn("origin", lit(origin)) for origin, df in members_by_origin.items()
    )
