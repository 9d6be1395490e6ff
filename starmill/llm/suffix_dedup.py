"""Remove all repeated byte substrings of a given length, found by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would bottleneck on one task. Instead, windows of the given length are partitioned
by their anchor (minimizer), the substring with the smallest hash. Equal windows have equal anchors, so texts can be
split into fragments whose windows share an anchor, and the fragments hash-partitioned into independent buckets.
Within a bucket, separate tasks compute each shard's BWT, and another task merges them and extracts the duplicates.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from starmill.llm.anchors import MIN_WIDTH, anchored_fragments
from starmill.llm.arrays import flat_bytes, list_array, run_starts
from starmill.llm.blocks import pack_numbers, unpack_numbers
from starmill.llm.bwt import SYMBOL_TYPE, merge, transform
from starmill.llm.documents import digest, let, text_or_empty, join_document_results
from starmill.sources.scratch import materialize, materialize_with_cleanup

RANGES = "array<struct<start: int, end: int>>"

# Anchor width starts at a sixth of the window. For skewed anchors it grows to half, then to the full window.
ANCHOR_SHARES = (6, 2, 1)
SHARDS_PER_BUCKET = 2
POSITION_BITS = 32


def dedup_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = 40_000, crowd: int = 1000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Duplicate rows count as separate occurrences and match each other. Adds the columns
    ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges as ``start`` and exclusive ``end``) and ``kept``
    (the remaining bytes, which may begin or end mid-character). Null text has 0 bytes.

    Args:
        docs: Input documents.
        length: Minimum duplicate length in bytes. Must be at least 8.
        shard_bytes: Target average shard size. Does not affect results.
        crowd: Skew threshold. If more distinct fragments than this share an anchor, they are repartitioned by a
            longer anchor. Bounds the bucket size and does not affect results.
    """
    if length < MIN_WIDTH:
        raise ValueError(f"length must be {MIN_WIDTH} or more")
    data = text_or_empty().cast("binary")
    key = digest(concat_ws(":", "doc_id", xxhash64(data)))
    widths = sorted({max(length // divisor, MIN_WIDTH) for divisor in ANCHOR_SHARES})
    strings = docs.select(
        key.alias("key"), data.alias("data"), lit(1).cast("long").alias("copies")
    )
    repeats = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeats(strings, length, widths, shard_bytes, crowd),
    )

    def build_result(ranges: Column) -> Column:
        spans = coalesce(ranges, array().cast(RANGES))
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(data)),
            lambda start, end: struct(
                start.alias("start"), (end - start).alias("size")
            ),
        )

        def extract_retained(text_bytes: Column) -> Column:
            return F.transform(
                gaps,
                lambda gap: text_bytes.substr(gap["start"] + 1, gap["size"]).cast(
                    "string"
                ),
            )

        n_removed = aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )
        return struct(
            F.length(data).cast("long").alias("n_bytes"),
            n_removed.alias("n_removed"),
            spans.alias("spans"),
            # Concatenate as strings, which Spark does in a single copy without validating the bytes.
            array_join(let(data, extract_retained), "").cast("binary").alias("kept"),
        )

    return join_document_results(docs, repeats, build_result, key)


def _find_repeats(
    strings: DataFrame, length: int, widths: Sequence[int], shard_bytes: int, crowd: int
) -> DataFrame:
    """Return the ``key`` and maximal duplicate ``ranges`` of each string that contains duplicates.

    ``copies`` is the number of identical strings a row represents. Join inputs are materialized so adaptive query
    execution can split partitions skewed by a hot anchor or fragment.
    """
    spark = strings.sparkSession
    occurrences = materialize_with_cleanup(
        spark, lambda: anchored_fragments(strings, length, widths[0])
    )

    def find_fragment_repeats() -> DataFrame:
        fragments = materialize(
            occurrences.groupBy("anchor", "key", "data").agg(
                F.sum("copies").alias("copies")
            )
        )
        skewed_anchors = materialize(
            fragments.groupBy("anchor").count().filter(col("count") > crowd)
        )
        if len(widths) == 1 or skewed_anchors.isEmpty():
            return _find_repeats_in_buckets(fragments, length, shard_bytes)
        flagged = materialize(fragments.join(skewed_anchors, "anchor", "left"))
        skewed_repeats = _find_repeats(
            flagged.filter(col("count").isNotNull()),
            length,
            widths[1:],
            shard_bytes,
            crowd,
        )
        return _find_repeats_in_buckets(
            flagged.filter(col("count").isNull()), length, shard_bytes
        ).union(skewed_repeats)

    repeats = occurrences.join(
        materialize_with_cleanup(spark, find_fragment_repeats), "key"
    )
    source_range = struct(
        *((col(bound) + col("at")).alias(bound) for bound in ("start", "end"))
    )
    by_source = repeats.select("owner", "at", inline("ranges")).groupBy(
        col("owner").alias("key")
    )
    return by_source.agg(
        let(sort_array(collect_set(source_range)), _merge_ranges).alias("ranges")
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(RANGES)

    return let(array(ranges["start"], sort_array(ranges["end"])), merge_bounds)


def _find_repeats_in_buckets(
    fragments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return each fragment's duplicate ``ranges``. The merge stage shuffles the BWTs rather than the raw text."""
    total_bytes = fragments.agg(F.sum(F.length("data"))).first()[0] or 0
    n_buckets = total_bytes // (SHARDS_PER_BUCKET * shard_bytes) + 1
    bucketed = fragments.select(
        pmod(xxhash64("anchor"), lit(n_buckets)).alias("bucket"),
        pmod(xxhash64("key"), lit(SHARDS_PER_BUCKET)).alias("shard"),
        "key",
        "data",
        "copies",
    )

    def transform_shard(shard: pa.Table) -> pa.Table:
        symbols = transform(*flat_bytes(shard["data"].combine_chunks()))
        list_columns = {
            name: list_array([0, len(shard)], shard[name].combine_chunks())
            for name in ("key", "copies")
        }
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "symbols": [pack_numbers(symbols)],
                **list_columns,
            }
        )

    def merge_bucket(shards: pa.Table) -> pa.Table:
        return _repeated_ranges(shards, length)

    transformed = bucketed.groupBy("bucket", "shard").applyInArrow(
        transform_shard,
        "bucket long, symbols binary, key array<binary>, copies array<long>",
    )
    return transformed.groupBy("bucket").applyInArrow(
        merge_bucket, f"key binary, ranges {RANGES}"
    )


def _repeated_ranges(shards: pa.Table, length: int) -> pa.Table:
    """Merge the shards' BWTs and return the duplicate ranges per key.

    An interval of suffixes sharing a ``length``-symbol prefix is a duplicate if its ``copies`` sum to at least two.
    """
    keys, copies = (
        shards[name].combine_chunks().flatten() for name in ("key", "copies")
    )
    merged = merge(
        [
            unpack_numbers(packed).astype(SYMBOL_TYPE)
            for packed in shards["symbols"].to_pylist()
        ],
        length,
    )
    has_full_window = merged.remaining >= length
    string_ids = merged.string[has_full_window]
    suffix_lengths = merged.remaining[has_full_window]
    interval_ids = np.cumsum(merged.common[has_full_window] < length)
    is_repeated = (
        np.bincount(interval_ids, copies.to_numpy()[string_ids])[interval_ids] > 1
    )

    sizes = np.bincount(merged.string) - 1
    positions = np.sort(
        string_ids[is_repeated].astype(np.int64) << POSITION_BITS
        | (sizes[string_ids] - suffix_lengths)[is_repeated]
    )
    run_offsets = run_starts(positions - np.arange(len(positions)))
    starts = positions[run_offsets].astype(np.int32)
    key_indices = positions[run_offsets] >> POSITION_BITS
    ends = (
        starts
        + np.diff(run_offsets, append=len(positions)).astype(np.int32)
        + (length - 1)
    )
    key_offsets = run_starts(key_indices)
    ranges = list_array(
        np.append(key_offsets, len(key_indices)),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )
    return pa.table({"key": keys.take(key_indices[key_offsets]), "ranges": ranges})
