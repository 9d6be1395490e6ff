"""Joins from a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmill.functions import quoted
from starmill.session import small_tasks
from starmill.sources.parquet import get_compact_write_options
from starmill.sources.scratch import (
    materialize,
    materialize_compactly,
    materialize_bucketed,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

MAX_HOT_KEYS = 1000
MAX_SALTS = 1024
HOT_KEY_SAMPLE = 0.01
TABLE_ROWS_PER_BUCKET = 1_000_000
# Every task writes one file per bucket, so a shuffle is cheaper above this bucket count.
MAX_LOOKUP_BUCKETS = 128
# The Bloom filter consists of 64-bit words. Reaching the size cap only raises the false positive rate.
KEYS_PER_FILTER_WORD = 6
MAX_FILTER_WORDS = 1 << 21

_KEY = "_join_key"
_SALT = "_salt"
_MATCHED = "_listed"
_WORD = "_filter_word"
_BITS = "_filter_bits"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` on columns with matching names and types. The result equals a plain join.

    The lookup table is broadcast if it is small enough, which avoids shuffling ``rows``. Otherwise the hot keys of
    ``rows`` are salted to distribute them across tasks.

    Args:
        rows: The large side of the join.
        table: The lookup table.
        on: The join columns.
        how: The join type.
        null_safe: Whether null keys match each other.
    """
    if not null_safe:
        return prepare_lookup(rows, on, how, sized_like=table)(table)
    # Wrap the join keys in a struct, because struct comparison treats null fields as equal.
    rows, table = (df.withColumn(_KEY, struct(*on)) for df in (rows, table))
    return lookup(rows, table.drop(*on), [_KEY], how).drop(_KEY)


def lookup_each(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: JoinType = "inner",
    *,
    skewed_like: DataFrame | None = None,
    in_buckets: bool = False,
) -> DataFrame:
    """Run a ``lookup`` against each table, keyed by join column. Hot keys for all large tables are sampled in one pass.

    ``skewed_like`` is an optional DataFrame with the same keys that is cheaper to sample. With ``in_buckets``, large
    tables are joined through a bucketed scratch table instead of a shuffle. Columnar compression makes this far
    smaller, but the rows are written eagerly and in full, so it is best used when every column is needed. Rows
    bucketed by ``store_for_lookup`` are joined to the corresponding table without being shuffled or rewritten.
    """
    presalted_keys = [key for key in tables if salt_column(key) in rows.columns]
    keys_to_salt = [
        [key]
        for key, table in tables.items()
        if key not in presalted_keys and not fits_broadcast(table)
    ]
    hot_keys = (
        _sample_hot_keys(rows if skewed_like is None else skewed_like, *keys_to_salt)
        if keys_to_salt
        else []
    )
    for key, table in tables.items():
        if key in presalted_keys:
            rows = _restore_column_order(
                _join_presalted(rows, table, key, how), rows
            ).drop(salt_column(key))
        elif [key] in keys_to_salt:
            rows = _restore_column_order(
                _salted_join(rows, table, [key], how, hot_keys, in_buckets), rows
            )
        else:
            rows = _restore_column_order(rows.join(broadcast(table), key, how), rows)
    return rows


def store_for_lookup(
    table: DataFrame, key: str, *, skewed_like: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes rows so a later ``lookup_each`` on ``table`` won't shuffle or rewrite them.

    If the table qualifies for a bucketed join, the rows get a ``salt_column`` that distributes the hot keys of
    ``skewed_like`` across buckets. Keep that column until the lookup, which drops it.
    """
    buckets = lookup_bucket_count(table)
    if not buckets:
        return materialize_compactly
    salt_col = salt_column(key)
    salt_expr = _salt_column(
        _is_hot([key], _sample_hot_keys(skewed_like, [key])), _salt_count(table)
    )
    return lambda rows: _store_in_buckets(
        rows.withColumn(salt_col, salt_expr), [key, salt_col], buckets
    )


def salt_column(key: str) -> str:
    """Return the name of the salt column that ``store_for_lookup`` may add."""
    return f"{_SALT}_{key}"


def prepare_lookup(
    rows: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    sized_like: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable join function for lookup tables similar to ``sized_like`` in row count and width.

    The join strategy is chosen once, for iterative algorithms whose intermediate tables lack useful size estimates.
    """
    if fits_broadcast(sized_like):
        return lambda table: _restore_column_order(
            rows.join(broadcast(table), list(on), how), rows
        )
    hot_keys = _sample_hot_keys(rows, on)
    return lambda table: _restore_column_order(
        _salted_join(rows, table, on, how, hot_keys), rows
    )


def flag_matching_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column flagging rows whose key is in ``keys``, which must be distinct. Matching is null-safe.

    If ``keys`` is too large to broadcast, a size-capped Bloom filter rules out most non-matching rows without a
    shuffle, and only the remaining candidates are shuffled for an exact join. ``rows`` is then read more than once.
    """
    on = keys.columns
    flagged_keys = materialize_if_large(keys.withColumn(name, lit(True)))

    def add_match_flag(df: DataFrame) -> DataFrame:
        return lookup(df, flagged_keys, on, "left", null_safe=True).withColumn(
            name, col(name).isNotNull()
        )

    if fits_broadcast(flagged_keys):
        return add_match_flag(rows)
    candidates, unmatched = _split_by_bloom_filter(rows, flagged_keys, on)
    return unmatched.withColumn(name, lit(False)).unionByName(
        add_match_flag(candidates)
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) against the distinct ``keys``, using ``flag_matching_keys``."""
    flagged = flag_matching_keys(rows, keys, _MATCHED)
    return flagged.filter(col(_MATCHED)).drop(_MATCHED), flagged.filter(
        ~col(_MATCHED)
    ).drop(_MATCHED)


def unmatched_groups(groups: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the aggregated rows whose key is null or missing from ``table``.

    The outer join is deliberate. The optimizer may push an anti-join below the aggregation, which would send all
    rows of a hot key to a single task.
    """
    known_keys = table.select(key, lit(True).alias("_known")).distinct()
    return (
        groups.join(known_keys, key, "left")
        .filter(col("_known").isNull())
        .select(*map(quoted, groups.columns))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def lookup_bucket_count(table: DataFrame) -> int:
    """Return the bucket count for a bucketed join to ``table``, or 0 if a broadcast or shuffle join is preferable."""
    if fits_broadcast(table):
        return 0
    buckets = max(
        table.count() // TABLE_ROWS_PER_BUCKET + 1,
        table.sparkSession.sparkContext.defaultParallelism,
    )
    return buckets if buckets <= MAX_LOOKUP_BUCKETS else 0


def estimated_bytes(table: DataFrame) -> int:
    """Return the planner's size estimate for a table, which is derived from its file sizes."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize the table if its estimated size exceeds the broadcast threshold.

    Size estimates ignore filters and grouping, so a small aggregate of a large table looks large until it is written.
    """
    return table if fits_broadcast(table) else materialize(table)


def _sample_hot_keys(rows: DataFrame, *join_keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys in a sample. They affect only partitioning, never the result."""
    hashes = rows.select(array([xxhash64(*on) for on in join_keys]).alias(_KEY))
    sampled = hashes.sample(HOT_KEY_SAMPLE, seed=0).select(explode(_KEY).alias(_KEY))
    key_counts = (
        sampled.groupBy(_KEY).count().filter(col("count") > 1).orderBy(desc("count"))
    )
    return [row[_KEY] for row in key_counts.take(MAX_HOT_KEYS)]


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Each key sets three bits in one filter word."""
    key_hash = xxhash64(*on)
    num_words = min(table.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = shiftrightunsigned(key_hash, 18) % num_words
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = materialize(
        table.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
    )
    probed = rows.withColumn(_WORD, word_index).join(
        broadcast(bloom_filter), _WORD, "left"
    )
    might_match = col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(_WORD, _BITS), probed.filter(
        ~might_match
    ).drop(_WORD, _BITS)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType,
    hot_keys: Sequence[int],
    in_buckets: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``rows`` and replicates their lookup rows for every salt value.

    Adaptive query execution (AQE) alone cannot split a skewed join whose lookup side ends in an aggregation on the
    join key, as most do. Salting gives both sides their own shuffle, so AQE can also split any remaining skewed
    partitions. The salt is derived from the input partition ID, so it is stable across task retries.
    """
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(
            f"the join columns {list(on)} must have the same types on both sides"
        )
    num_salts = _salt_count(rows)
    is_hot = _is_hot(on, hot_keys)
    salted = rows.withColumn(_SALT, _salt_column(is_hot, num_salts))
    replicated = table.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    if in_buckets and (buckets := lookup_bucket_count(table)):
        # Use a per-bucket hash join to avoid sorting the rows again.
        salted = _store_in_buckets(salted, [*on, _SALT], buckets)
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def _join_presalted(
    rows: DataFrame, table: DataFrame, key: str, how: JoinType
) -> DataFrame:
    """Join already salted rows, replicating each hot key's lookup rows up to its maximum salt value."""
    salt_col = salt_column(key)
    max_salts = (
        rows.filter(col(salt_col) > 0).groupBy(key).agg(F.max(salt_col).alias(salt_col))
    )
    salt_values = explode(sequence(lit(0), coalesce(salt_col, lit(0))))
    replicated = table.join(broadcast(max_salts), key, "left").withColumn(
        salt_col, salt_values
    )
    return rows.join(replicated.hint("shuffle_hash"), [key, salt_col], how)


def _salt_count(rows: DataFrame) -> int:
    return min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )


def _is_hot(on: Sequence[str], hot_keys: Sequence[int]) -> Column:
    hashes = ", ".join(f"{key}L" for key in hot_keys) or "NULL"
    return expr(f"xxhash64({', '.join(map(quoted, on))}) IN ({hashes})")


def _salt_column(is_hot: Column, num_salts: int) -> Column:
    return when(is_hot, spark_partition_id() % num_salts).otherwise(0)


def _store_in_buckets(rows: DataFrame, on: Sequence[str], buckets: int) -> DataFrame:
    """Materialize rows as a bucketed table, using small tasks because each task sorts its rows by bucket."""
    with small_tasks(rows.sparkSession):
        return materialize_bucketed(
            rows, on, get_compact_write_options(rows), buckets=buckets
        )


def _restore_column_order(joined: DataFrame, rows: DataFrame) -> DataFrame:
    """Restore the original column order after a join moves the join columns to the front."""
    return joined.select(*map(quoted, dict.fromkeys([*rows.columns, *joined.columns])))
