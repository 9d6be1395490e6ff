"""Exact and fuzzy record linkage without all-pairs comparison."""

from collections.abc import Sequence
from itertools import combinations, product
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from starmill.functions.text import normalize_spelling
from starmill.operators.frames import explode_records
from starmill.operators.joins import lookup, materialize_if_large
from starmill.sources.scratch import materialize, materialize_with_cleanup

VARIANT_WIDTH = 24
# Strings are split into max_edits + INTACT_PARTS segments, so at least this many segments remain unedited.
INTACT_PARTS = 3
# Maximum block size for direct comparison. Larger blocks are first re-blocked on deletion variants.
CROWD = 128
KEYS_PER_TASK = 500_000


def link_exact_matches(
    records: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Link records with equal non-null values, returning edges ``a`` < ``b`` from the smallest ID to each other ID.

    A group of n matching records yields n - 1 edges, which gives the same connectivity as linking all pairs.
    """
    candidates = records.select(col(id_col).alias("b"), *columns).dropna()
    match_groups = (
        candidates.groupBy(*columns)
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .filter("a < last")
    )
    return (
        lookup(candidates, materialize_if_large(match_groups), columns)
        .filter("a < b")
        .select("a", "b")
    )


def find_similar_spellings(
    records: DataFrame,
    text: str,
    max_edits: int,
    within: Column | None = None,
    width: int = VARIANT_WIDTH,
) -> DataFrame:
    """Find all pairs ``<text>_a``, ``<text>_b`` at most ``max_edits`` apart, including reversed pairs and self-pairs.

    An edit affects only one segment of a string, so distinct strings are blocked on the segments that may be
    unedited and then compared in full. Strings in oversized blocks fall back to symmetric deletion keys, which are
    more selective but far more numerous: two similar strings become equal after deleting up to ``max_edits``
    characters from each, as do their first ``width`` characters. Both strategies find every pair, so neither
    ``CROWD`` nor ``width`` affects the result. Only strings with the same value of ``within`` are paired.
    """

    def find_pairs() -> DataFrame:
        id_cols = [
            monotonically_increasing_id().alias("id"),
            xxhash64(lit(within)).alias("scope"),
        ]
        spellings = materialize(
            records.select(text)
            .dropna()
            .distinct()
            .select(col(text).alias("text"), *id_cols)
        )
        segment_keys = _shared_segment_keys(spellings, max_edits)
        is_oversized = col("holders") > CROWD
        fallback_spellings = materialize(
            spellings.join(
                segment_keys.filter(is_oversized).select("id").distinct(), "id"
            )
        )
        blocking_keys = segment_keys.filter(~is_oversized)
        if not fallback_spellings.isEmpty():
            blocking_keys = blocking_keys.unionByName(
                _shared_deletion_keys(fallback_spellings, max_edits, width)
            )
        matches = _find_similar_pairs(blocking_keys.join(spellings, "id"), max_edits)
        symmetric_pairs = matches.select(
            explode_records([{"a": "a", "b": "b"}, {"a": "b", "b": "a"}])
        )
        return symmetric_pairs.union(spellings.select("text", "text")).toDF(
            f"{text}_a", f"{text}_b"
        )

    return materialize_with_cleanup(records.sparkSession, find_pairs)


def unify_spellings(rows: DataFrame, column: str) -> DataFrame:
    """Replace each string with its most frequent spelling, ignoring case, accents, spacing and punctuation.

    Ties resolve to the smallest string, and strings without letters or digits become null. Normalization runs only
    on distinct values.
    """
    spellings = materialize(
        rows.groupBy(column).count().withColumn("_folded", normalize_spelling(column))
    )
    most_frequent = F.min(struct(-col("count"), column))[column].alias("_usual")
    canonical = (
        spellings.filter(col("_folded") != "").groupBy("_folded").agg(most_frequent)
    )
    replacements = materialize_if_large(
        lookup(spellings, canonical, ["_folded"]).select(column, "_usual")
    )
    return (
        lookup(rows, replacements, [column], "left")
        .withColumn(column, col("_usual"))
        .drop("_usual")
    )


def _alignments(max_edits: int) -> list[tuple[int, ...]]:
    """List the alignments that do not lengthen a string: the length reduction, intact segments and their shifts."""
    segments = range(max_edits + INTACT_PARTS)
    alignments = set()
    # Multiple edits in one segment are treated as one edit each in that segment and its neighbours.
    for edited, length_deltas in product(
        combinations(segments, max_edits), product((-1, 0, 1), repeat=max_edits)
    ):
        intact = [segment for segment in segments if segment not in edited]
        shifts = [
            sum(delta for index, delta in zip(edited, length_deltas) if index < segment)
            for segment in intact
        ]
        if sum(length_deltas) <= 0:
            alignments.add((-sum(length_deltas), *intact, *shifts))
    return sorted(alignments)


def _shared_segment_keys(spellings: DataFrame, max_edits: int) -> DataFrame:
    """Build blocking keys from a string's ``own`` segments and those of any string it could be an edited copy of."""
    segments, shifts = (
        [f"{prefix}_{i}" for i in range(INTACT_PARTS)] for prefix in ("part", "shift")
    )
    alignments = [
        dict(zip(["lost", *segments, *shifts], map(lit, values)))
        for values in _alignments(max_edits)
    ]
    length = F.length("text") + col("lost")

    def extract_segment(segment: str, shift: str) -> Column:
        start, end = (
            (length * (col(segment) + step) / (max_edits + INTACT_PARTS)).cast("int")
            for step in (0, 1)
        )
        return col("text").substr(start + col(shift) + 1, end - start)

    key = xxhash64("scope", length, *segments, *map(extract_segment, segments, shifts))
    is_own = sum(F.abs(name) for name in ["lost", *shifts]) == 0
    num_tasks = _task_count(spellings, len(alignments))
    return _shared_keys(
        spellings.repartition(num_tasks, "id").select("*", explode_records(alignments)),
        key,
        is_own,
        num_tasks,
    )


def _shared_deletion_keys(
    spellings: DataFrame, max_edits: int, width: int
) -> DataFrame:
    """Build blocking keys by deleting up to ``max_edits`` of each string's first ``width`` characters."""
    num_tasks = _task_count(spellings, comb(width + max_edits, max_edits))
    initial_cols = {"variant": left("text", lit(width)), "position": lit(1)}
    variants = spellings.repartition(num_tasks, "id").withColumns(initial_cols)
    for _ in range(max_edits):
        # Deleting at the position past the last character is a no-op.
        positions = explode(sequence("position", F.length("variant") + 1))
        variants = variants.withColumn("position", positions)
        variants = variants.withColumn(
            "variant", overlay("variant", lit(""), "position", 1)
        )
    return _shared_keys(variants, xxhash64("variant", "scope"), lit(True), num_tasks)


def _task_count(df: DataFrame, keys_per_row: int) -> int:
    """Return the task count needed to sort the keys in memory. Size estimates ignore the number of keys per string."""
    return max(
        df.count() * keys_per_row // KEYS_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _shared_keys(
    rows: DataFrame, key: Column, is_own: Column, num_tasks: int
) -> DataFrame:
    """Keep blocking keys with an ``own`` row and more than one distinct ``id``, dropping the rest after one shuffle."""
    key_window = Window.partitionBy("key")
    is_shared = bool_or("own").over(key_window) & (
        F.min("id").over(key_window) < F.max("id").over(key_window)
    )
    keyed = rows.select(key.alias("key"), "id", is_own.alias("own")).repartition(
        num_tasks, "key"
    )
    flagged = keyed.withColumns(
        {"holders": count("*").over(key_window), "shared": is_shared}
    )
    return materialize(flagged.filter("shared").drop("shared").distinct())


def _find_similar_pairs(keyed: DataFrame, max_edits: int) -> DataFrame:
    """Find similar pairs ``a`` < ``b`` per blocking key. The join compares them, so non-matches are never shuffled."""
    index_side = keyed.filter("own").select("key", col("text").alias("a"))
    probe_side = keyed.select("key", col("text").alias("b"), "own")
    candidate_pairs = index_side.join(probe_side.hint("merge"), "key").filter(
        "a < b OR (a > b AND NOT own)"
    )
    matches = candidate_pairs.filter(levenshtein("a", "b", max_edits) >= 0)
    return matches.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
