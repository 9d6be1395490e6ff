"""Split byte strings into fragments so that identical windows always fall in fragments with the same anchor.

A window's anchor is its minimizer: the substring with the smallest hash (Roberts et al., 2004). Adjacent windows
usually share a minimizer, so each fragment covers a run of consecutive windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct, transform

from starmill.llm.arrays import ODD_MULTIPLIER, flat_bytes, chunk_slices, run_starts
from starmill.llm.documents import digest, let
from starmill.sources.scratch import materialize

MIN_WIDTH = 8
CHUNK_BYTES = 1 << 16

_RUN_SCHEMA = "key binary, anchor long, at int, size int, count long"


def anchored_fragments(df: DataFrame, length: int, width: int) -> DataFrame:
    """Return the fragments whose anchor occurs at least twice. Only these can contain a duplicate window.

    The result has ``key`` (the fragment's digest), ``data``, ``copies``, ``anchor``, ``owner`` (the source string's
    key) and ``at`` (the offset in the source string).

    Args:
        df: Byte strings with a ``key``, the bytes as ``data``, and the number of ``copies`` each row represents.
        length: Window size in bytes.
        width: Anchor size in bytes, between ``MIN_WIDTH`` and ``length``.
    """
    df = df.select("key", "data", "copies")
    runs = materialize(df.mapInArrow(partial(_anchor_runs, length, width), _RUN_SCHEMA))
    shared_anchors = materialize(
        runs.groupBy("anchor")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") > 1)
    )
    runs_agg = collect_set(struct("anchor", "at", "size")).alias("runs")
    candidate_runs = runs.join(shared_anchors, "anchor").groupBy("key").agg(runs_agg)

    def extract_fragments(data: Column) -> Column:
        return transform(
            "runs",
            lambda run: run.withField("data", data.substr(run["at"] + 1, run["size"])),
        )

    joined_df = df.join(candidate_runs.hint("merge"), "key").withColumnRenamed(
        "key", "owner"
    )
    fragments = joined_df.select(
        "owner", "copies", inline(let(col("data"), extract_fragments))
    )
    return fragments.withColumn("key", digest("data")).drop("size")


def _anchor_runs(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor, with the anchor's occurrence ``count`` per run."""
    for batch in batches:
        for chunk_slice in chunk_slices(flat_bytes(batch["data"])[1], CHUNK_BYTES):
            chunk = batch[chunk_slice]
            data, offsets = flat_bytes(chunk["data"])
            if len(data) < length:
                continue
            rows, anchors, starts, ends = runs_by_anchor_position(
                _substring_hashes(data, width), offsets, length, width
            )
            # Periodic text repeats the same anchor every period, so merge those runs up to a bounded size.
            group_starts = run_starts(rows, anchors, starts // length)
            counts = np.diff(group_starts, append=len(rows))
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows[group_starts]),
                    "anchor": anchors[group_starts],
                    "at": starts[group_starts].astype(np.int32),
                    "size": (
                        ends[group_starts + counts - 1]
                        - starts[group_starts]
                        + length
                        - 1
                    ).astype(np.int32),
                    "count": counts * chunk["copies"].to_numpy()[rows[group_starts]],
                }
            )


def runs_by_anchor_position(
    hashes: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Group windows by anchor position and return each run's string index, anchor and range of window starts."""
    # Pack the position into the low 32 bits of each hash, so the sliding minimum also gives the argmin.
    minimizers = _sliding_minima(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), length - width + 1
    )
    bounds = np.union1d(
        run_starts(minimizers),
        np.append(offsets, offsets - length + 1).clip(0, len(minimizers)),
    )
    rows = offsets.searchsorted(bounds[:-1], "right") - 1
    within_string = bounds[:-1] + length <= offsets[rows + 1]
    rows = rows[within_string]
    starts = bounds[:-1][within_string]
    ends = bounds[1:][within_string]
    anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)
    return rows, anchors, starts - offsets[rows], ends - offsets[rows]


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the substring of ``width`` bytes at each position."""
    return extend_hashes(
        np.ndarray(len(data) - 7, "<u8", data, strides=1) * ODD_MULTIPLIER, 8, width
    )


def extend_hashes(hashes: np.ndarray, current_width: int, width: int) -> np.ndarray:
    """Extend sliding-window hashes from ``current_width`` to ``width`` items by combining overlapping halves."""
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= ODD_MULTIPLIER
        hashes = mixed
        current_width = current_width + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
