"""Remove lines within a small edit distance of an earlier line, using only built-in DataFrame functions.

This is a partition-based edit similarity join (Li, Deng, Wang and Feng, 2011). Each line is split into
``max_edits + 1`` segments, so any similar line must contain at least one of them unchanged at a nearby offset.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from starmill.llm.documents import WHITESPACE, document_key, let, join_document_results
from starmill.llm.edit_distance import bounded_edit_distance
from starmill.session import temporary_settings
from starmill.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_cleanup,
)

# One edit affects at most three words: it replaces a word, splits one into two or merges two into one.
WORDS_PER_EDIT = 3
# monotonically_increasing_id stores the partition ID above this many low-order bits.
POSITION_BITS = 33


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, crowd: int = 10_000
) -> DataFrame:
    """Remove from ``text`` each line that is within ``max_edits`` of any earlier line of the input.

    Lines are split on ``\\n`` and ordered by document, then by position, so duplicates within a document are also
    removed. Rows with the same id and text are treated as one document and get identical results. Null text stays
    null. Adds the columns ``n_lines``, ``n_removed`` and ``n_original`` (the number of non-blank lines retained);
    all are 0 for null or empty text. Blank lines are always retained.

    Args:
        docs: The input documents.
        max_edits: Maximum number of code point insertions, deletions and substitutions between duplicate lines.
        min_chars: Lines shorter than this after trimming spaces are deduplicated by exact match only, since a few
            edits can turn a short line into an unrelated one.
        crowd: Skew threshold. If more lines than this share a segment, they are split again. Does not affect results.
    """
    if min_chars <= 2 * max_edits:
        raise ValueError("min_chars must be more than twice max_edits")
    originals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _first_occurrence_positions(docs, max_edits, min_chars, crowd),
    )
    return join_document_results(
        docs,
        originals,
        lambda positions: let(
            _split_lines(), lambda lines: _rebuild_text(lines, positions)
        ),
    )


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE)) == ""


def _first_occurrence_positions(
    docs: DataFrame, max_edits: int, min_chars: int, crowd: int
) -> DataFrame:
    """Return the positions of each document's lines that have no earlier match. Exact duplicates are dropped first."""
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", posexplode(_split_lines()).alias("at", "line")
    )
    non_blank = lines.filter(~_is_blank(col("line")))
    distinct = _store_with_entry_ids(
        non_blank.groupBy("line").agg(F.min(struct("doc", "at")).alias("first"))
    )
    long_lines = distinct.filter(F.length(trim("line")) >= min_chars)
    duplicates = materialize(
        reduce(
            DataFrame.union, _find_near_duplicate_lines(long_lines, max_edits, crowd)
        )
    )
    originals = distinct.select("first").join(duplicates, "first", "left_anti")
    return originals.groupBy("first.doc").agg(collect_list("first.at").alias("places"))


def _rebuild_text(lines: Column, positions: Column) -> Column:
    original_positions = coalesce(positions, array())
    blank_positions = array_compact(
        transform(lines, lambda line, i: when(_is_blank(line), i))
    )

    def build_result(kept_lines: Column) -> Column:
        return struct(
            when(col("text").isNotNull(), array_join(kept_lines, "\n")).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(kept_lines)).cast("long").alias("n_removed"),
            size(original_positions).cast("long").alias("n_original"),
        )

    return let(
        transform(
            sort_array(concat(original_positions, blank_positions)), lambda i: lines[i]
        ),
        build_result,
    )


class _Probe(NamedTuple):
    """An index lookup for one segment of strings that are ``shorter`` characters shorter than the probing string."""

    shorter: int
    segment: int
    shift: int
    segments: int

    @property
    def is_own_segment(self) -> bool:
        """Whether this is one of the string's own segments, which serve as its index keys."""
        return self.shorter == 0 and self.shift == 0

    def key(self) -> Column:
        """Return the join key: a hash of the parent group key, target length, segment number and substring."""
        start, end = self._bounds()
        substring = substr("rest", start + 1, end - start)
        return xxhash64(
            "crowd", col("length") - self.shorter, lit(self.segment), substring
        )

    def remainder(self) -> Column:
        """Return the string with the probed substring removed."""
        start, end = self._bounds()
        return concat(left("rest", start), substr("rest", end + 1))

    def _bounds(self) -> list[Column]:
        length = col("length").cast("long") - self.shorter
        return [
            (length * i / self.segments).cast("int") + self.shift
            for i in (self.segment, self.segment + 1)
        ]


def _build_probes(max_edits: int) -> list[_Probe]:
    """Build the probes, skipping shifts that require more edits on either side than that side has segments."""
    return [
        _Probe(length_diff, segment, shift, max_edits + 1)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]


def _store_with_entry_ids(df: DataFrame) -> DataFrame:
    """Materialize the rows with a unique ``entry`` ID, bucketed by source partition ID (``part``)."""
    return materialize_bucketed(
        _with_partition_id(df.withColumn("entry", monotonically_increasing_id())),
        "part",
    )


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn("part", shiftright("entry", POSITION_BITS))


def _join_entry_texts(candidate_ids: DataFrame, entries: DataFrame) -> DataFrame:
    """Attach text to candidates with a bucketed join, so that only the narrow ID rows are shuffled."""
    candidates = entries.join(
        _with_partition_id(candidate_ids).hint("shuffle_hash"), ["part", "entry"]
    )
    with temporary_settings(
        entries.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return materialize(candidates.withColumn("sketch", _word_bitmap("line")))


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, crowd: int
) -> Iterator[DataFrame]:
    """Yield the ``first`` positions of distinct lines that are near duplicates of an earlier line.

    Templated lines all share a segment, which skews the join. Instead of comparing such a group pairwise, remove the
    shared segment and rerun the join on the remainders. Removing it does not increase the edit distance of any pair.
    """
    entries = lines.withColumns(
        {"crowd": lit(0).cast("long"), "remainder": lit(None).cast("string")}
    )
    while True:
        # Release the probe shuffle files and the index before fetching the text.
        candidate_ids = materialize_with_cleanup(
            lines.sparkSession, partial(_segment_members, entries, max_edits)
        )
        candidates = _join_entry_texts(candidate_ids, entries)
        min_length = F.min("length")
        can_split = min_length - ceil(min_length / (max_edits + 1)) > 2 * max_edits
        skew_flags = (
            _with_remaining_text(candidates)
            .groupBy("key")
            .agg(((count("*") > crowd) & can_split).alias("crowded"))
        )
        skewed_keys = materialize(skew_flags.filter("crowded").select("key"))
        if skewed_keys.isEmpty():
            yield _verify_candidates(candidates, max_edits)
            return
        yield _verify_candidates(
            materialize(candidates.join(skewed_keys, "key", "left_anti")), max_edits
        )
        entries = _store_with_entry_ids(
            _remainders(candidates.join(skewed_keys, "key", "left_semi"), max_edits)
        )


def _with_remaining_text(entries: DataFrame) -> DataFrame:
    return entries.withColumn("rest", coalesce("remainder", "line")).withColumn(
        "length", F.length("rest")
    )


def _segment_members(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per shared join ``key`` and entry, flagging whether the entry is ``indexed`` under that key.

    The index stores one entry per key and the join carries no text, so each probe produces at most one narrow row.
    """
    probes = _build_probes(max_edits)
    own_probe_ids = [i for i, probe in enumerate(probes) if probe.is_own_segment]
    entries = _with_remaining_text(entries)
    segments = entries.select(
        "entry", explode(array([probes[i].key() for i in own_probe_ids])).alias("key")
    )
    index = materialize(segments.groupBy("key").agg(F.min("entry").alias("holder")))
    probe_keys = entries.select(
        "entry",
        posexplode(array([probe.key() for probe in probes])).alias("probe", "key"),
    )
    both_sides = array(
        struct("entry", col("probe").isin(own_probe_ids).alias("indexed")),
        struct(col("holder").alias("entry"), lit(True).alias("indexed")),
    )
    matches = probe_keys.join(index, "key").filter(col("entry") != col("holder"))
    return (
        matches.select("key", inline(both_sides))
        .groupBy("key", "entry")
        .agg(F.max("indexed").alias("indexed"))
    )


def _remainders(candidates: DataFrame, max_edits: int) -> DataFrame:
    probe_remainders = [
        when(probe.key() == col("key"), probe.remainder())
        for probe in _build_probes(max_edits)
    ]
    remainder = explode(array_distinct(array_compact(array(probe_remainders))))
    return _with_remaining_text(candidates).select(
        "line", "first", col("key").alias("crowd"), remainder.alias("remainder")
    )


def _word_bitmap(line_col: str) -> Column:
    """Build a 64-bit sketch in which each word toggles one bit, so similar lines have a small Hamming distance."""
    one = lit(1).cast("long")
    return aggregate(
        split(line_col, " "),
        one,
        lambda acc, word: acc.bitwiseXOR(call_function("shiftleft", one, F.hash(word))),
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Find candidates with an earlier near duplicate. The semi-join stops at the first match and emits no pairs."""
    earlier = candidates.select(
        [col(name).alias(f"earlier_{name}") for name in candidates.columns]
    )
    is_near_duplicate = (
        (col("key") == col("earlier_key"))
        & (
            bit_count(col("sketch").bitwiseXOR(col("earlier_sketch")))
            <= WORDS_PER_EDIT * max_edits
        )
        & (col("indexed") | col("earlier_indexed"))
        & (col("earlier_first") < col("first"))
        & (
            bounded_edit_distance(col("line"), col("earlier_line"), max_edits)
            <= max_edits
        )
    )
    return candidates.join(earlier, is_near_duplicate, "left_semi").select("first")
