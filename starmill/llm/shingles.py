"""Build each document's set of word shingles, ordered by ascending document frequency."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starmill.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    flat_bytes,
    list_array,
    offsets_of,
    value_counts,
)
from starmill.llm.blocks import (
    REQUESTS_SCHEMA,
    build_block_row,
    split_into_blocks,
    iter_shard_slices,
    iter_blocks,
    pack_numbers,
    shard_count,
    unpack_numbers,
    with_shard_responses,
)
from starmill.llm.documents import document_key, text_or_empty

# A token packs a shingle's frequency class into the bits above its hash, so rare shingles sort first.
HASH_BITS = 56
CLASSES_PER_DOUBLING = 4
TOP_CLASS = 127
# Shingles are counted in 2**32 hash slots per shard. Collisions inflate frequencies, which only affects performance.
SLOT_BITS = 32


def ordered_shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc`` key, shingle set ``size``, ``set`` digest and ``shared`` tokens.

    Shingles unique to one row sort first and cannot match. They are excluded from ``shared``, which is therefore a
    suffix of the ordered set. If less than ``percent`` of a set is shared, ``set`` is null and ``shared`` is empty.
    """
    shards = shard_count(docs, 2 * block_bytes)
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().alias("text")
    ).select("doc.*", "text")
    blocks = texts.mapInArrow(
        partial(_count_in_blocks, width, shards, block_bytes),
        f"ids array<long>, variants array<long>, offsets binary, texts binary, {REQUESTS_SCHEMA}",
    )
    ordered = with_shard_responses(blocks, _frequency_classes).mapInArrow(
        partial(_order_sets, width, shards, percent),
        "id long, variant long, size int, set binary, shared array<long>",
    )
    return ordered.select(struct("id", "variant").alias("doc"), "size", "set", "shared")


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.values.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]
    return [
        _hash_shingles(hashes[start:end], width)
        for start, end in pairwise(offsets_of(is_word)[word_lists.offsets].tolist())
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    width = max(min(width, len(word_hashes)), 1)
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for step in range(width):
        hashes += word_hashes[step : step + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return value_counts((hashes >> (64 - HASH_BITS)).view(np.int64))[0]


def _count_in_blocks(
    width: int, shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Each shard request lists hash slots, then their document counts within the block."""
    for block in split_into_blocks(batches, block_bytes):
        slots, counts = value_counts(
            np.concatenate(_shingle_sets(block["text"], width)) % (shards << SLOT_BITS)
        )
        data, offsets = flat_bytes(block["text"])
        yield build_block_row(
            [
                (
                    shard,
                    pack_numbers(np.append(slots[shard_slice], counts[shard_slice])),
                )
                for shard, shard_slice in iter_shard_slices(slots >> SLOT_BITS)
            ],
            ids=block["id"],
            variants=block["variant"],
            offsets=pack_numbers(offsets),
            texts=zstandard.compress(data.tobytes(), 1),
        )


def _frequency_classes(questions: list[bytes]) -> Iterator[bytes]:
    """Yield one response per request: its slots that occur in multiple documents, then their frequency classes."""
    requests = [unpack_numbers(payload).reshape(2, -1) for payload in questions]
    slots, counts = np.concatenate(requests, axis=1)
    slot_indices = pa.array(slots).dictionary_encode().indices.to_numpy()
    doc_frequencies = np.bincount(slot_indices, counts)[slot_indices]
    for start, end in pairwise(
        offsets_of([request.shape[1] for request in requests]).tolist()
    ):
        shared_positions = start + np.flatnonzero(doc_frequencies[start:end] > 1)
        classes = np.minimum(
            CLASSES_PER_DOUBLING * np.log2(doc_frequencies[shared_positions]), TOP_CLASS
        ).astype(np.uint32)
        yield pack_numbers(np.append(slots[shared_positions], classes))


def _order_sets(
    width: int, shards: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = binary_array(
            unpack_numbers(block["offsets"]), zstandard.decompress(block["texts"])
        )
        sets = _shingle_sets(texts.view(pa.large_string()), width)
        sizes = np.array([len(hashes) for hashes in sets], np.int32)
        classes = _lookup_frequency_classes(
            np.concatenate(sets) % (shards << SLOT_BITS), block["answers"]
        )
        digests, shared = [], []
        for hashes, doc_classes in zip(sets, np.split(classes, np.cumsum(sizes)[:-1])):
            tokens = (doc_classes << HASH_BITS | hashes)[doc_classes > 0]
            is_candidate = 100 * len(tokens) >= percent * len(hashes) > 0
            digests.append(xxh3_128_digest(hashes) if is_candidate else None)
            shared.append(np.sort(tokens) if is_candidate else tokens[:0])
        yield pa.record_batch(
            {
                "id": pa.array(block["ids"], pa.int64()),
                "variant": pa.array(block["variants"], pa.int64()),
                "size": sizes,
                "set": pa.array(digests, pa.binary()),
                "shared": list_array(
                    offsets_of([len(tokens) for tokens in shared]),
                    np.concatenate(shared),
                ),
            }
        )


def _lookup_frequency_classes(slots: np.ndarray, responses: list[dict]) -> np.ndarray:
    """Return each slot's frequency class, defaulting to 0 for slots missing from the responses."""
    lookup_tables = [np.array([[-1], [0]])]
    for response in responses:
        shard_table = (
            unpack_numbers(response["payload"]).reshape(2, -1).astype(np.int64)
        )
        shard_table[0] += response["shard"] << SLOT_BITS
        lookup_tables.append(shard_table)
    known_slots, classes = np.concatenate(lookup_tables, axis=1)
    return classes[pc.index_in(slots, pa.array(known_slots)).fill_null(0).to_numpy()]
