"""Look up every word or shingle in a corpus-wide table without shuffling one row per occurrence.

Texts are packed into blocks of a few megabytes. Each block deduplicates its keys and batches them into one request
row per shard, so frequent keys do not cause skew. The shard responses are joined back to the blocks, which are
bucketed so that they are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    inline,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from starmill.llm.arrays import flat_bytes, list_array, chunk_slices, run_starts
from starmill.sources.scratch import materialize_bucketed

REQUESTS_SCHEMA = "questions array<struct<shard: int, payload: binary>>"

# Rows are several megabytes each, so Parquet must be able to close a row group after any row.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def shard_count(docs: DataFrame, text_bytes_per_shard: int) -> int:
    """Compute the number of shards from the total size of ``text`` in bytes."""
    return (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // text_bytes_per_shard + 1


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for block_slice in chunk_slices(flat_bytes(batch["text"])[1], block_bytes):
            yield batch[block_slice]


def iter_shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over the ``(shard_id, slice)`` pairs of an array of shard IDs sorted in ascending order."""
    starts = run_starts(shard_ids).tolist()
    return zip(
        shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(shard_ids)])
    )


def build_block_row(
    requests: Iterable[tuple[int, bytes]], **columns: pa.Array | bytes
) -> pa.RecordBatch:
    """Build a single-row batch from the columns (arrays become lists), followed by the requests as ``questions``."""
    request_array = pa.array(
        requests, pa.struct({"shard": pa.int32(), "payload": pa.binary()})
    )
    return pa.record_batch(
        {
            name: (
                pa.array([value])
                if isinstance(value, bytes)
                else list_array([0, len(value)], value)
            )
            for name, value in {**columns, "questions": request_array}.items()
        }
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield blocks as Python dicts, converting one row at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def with_shard_responses(
    blocks: DataFrame, handler: Callable[[list[bytes]], Iterable[bytes]]
) -> DataFrame:
    """Replace each block's ``questions`` column with an ``answers`` column of the same type, sorted by shard.

    ``handler`` receives all request payloads for one shard and returns a response payload for each.
    """

    def process_shard(shard_requests: pa.Table) -> pa.Table:
        payloads = pa.array(handler(shard_requests["payload"].to_pylist()), pa.binary())
        return shard_requests.select(["block", "shard"]).append_column(
            "payload", payloads
        )

    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    bucketed_blocks = materialize_bucketed(blocks_with_id, "block", WIDE_ROW_OPTIONS)
    requests = bucketed_blocks.select("block", inline("questions"))
    responses = (
        requests.groupBy("shard")
        .applyInArrow(process_shard, "block long, shard int, payload binary")
        .groupBy("block")
        .agg(sort_array(collect_list(struct("shard", "payload"))).alias("answers"))
    )
    # Force a sort-merge join: the planner cannot estimate the size of the responses and must not broadcast them.
    joined_df = bucketed_blocks.drop("questions").join(
        responses.hint("merge"), "block", "left"
    )
    return joined_df.withColumn("answers", coalesce("answers", array())).drop("block")


def pack_numbers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress uint32 values. Grouping by byte plane turns small values into long runs of zeros."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_numbers`` into a uint32 array."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").ravel()
