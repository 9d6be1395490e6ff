"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct words.

In a typical model, no piece crosses the marker that starts a word. A text's token ids are therefore the concatenated
ids of its marker-prefixed words, and each distinct word in the corpus only needs to be segmented once.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from starmill.llm.arrays import (
    binary_array,
    concatenated_ranges,
    flat_bytes,
    inverse_permutation,
    offsets_of,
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
from starmill.llm.documents import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
MARKER = "▁"
ID_TYPE = np.dtype("<u4")
WORD_COMPRESSION = 7

# This byte never occurs in valid UTF-8.
WORD_SEPARATOR = b"\xff"
# Protobuf merges fields appended to a serialized message. This normalizer_spec has no character map, adds no leading
# marker and preserves all whitespace, so appending it makes a model segment already normalised text as is.
NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def load_model(path: str | None = None) -> bytes:
    """Load a SentencePiece model, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    Raises:
        ValueError: A piece crosses a word boundary, so words cannot be segmented independently.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(f"the piece {piece!r} crosses a word boundary")
    return model


def encode_documents(
    docs: DataFrame, model: bytes, block_bytes: int = 8 << 20, *, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and token ``ids``, matching SentencePiece output with BOS and EOS.

    ``ids`` holds little-endian unsigned 32-bit integers, the format that training data loaders memory-map. Null or
    empty text yields only the BOS and EOS ids. Duplicate rows and null document ids are preserved. Other columns are
    dropped to avoid shuffling them. ``block_bytes`` sets how much text a task processes at once and does not affect
    results.

    If ``decode`` is set, the same worker also adds the ``text`` column of ``decode_documents``, avoiding a second
    Python worker.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    split_blocks = partial(
        _split_blocks, broadcast_model, block_bytes, shard_count(docs, 2 * block_bytes)
    )
    blocks = texts.mapInArrow(
        split_blocks,
        f"doc_ids array<long>, ends binary, words binary, shards binary, {REQUESTS_SCHEMA}",
    )
    segmented = with_shard_responses(blocks, partial(_segment_words, broadcast_model))
    output_schema = "doc_id long, n_tokens long, ids binary" + (
        ", text string" if decode else ""
    )
    return segmented.mapInArrow(
        partial(_assemble_ids, broadcast_model, decode), output_schema
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column with SentencePiece. Null ``ids`` yield null text."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        yield from (_decode_ids(processor, packed) for packed in batches)

    return encoded.withColumn("text", decode("ids"))


def _split_blocks(
    model: Broadcast, block_bytes: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its dictionary-encoded texts and shard requests for its distinct words."""
    processor = SentencePieceProcessor(model_proto=model.value)
    for block in split_into_blocks(batches, block_bytes):
        normalised = [
            processor.normalize(text.as_py()).replace(MARKER, " ").encode()
            for text in block["text"]
        ]
        words, ends = _pretokenize(pa.array(normalised, pa.large_binary()))
        word_indices, vocabulary, shard_ids = _dictionary_encode_words(words, shards)
        order = np.argsort(shard_ids, kind="stable")
        requests = [
            (
                shard,
                zstandard.compress(
                    WORD_SEPARATOR.join(vocabulary[order[shard_slice]]),
                    WORD_COMPRESSION,
                ),
            )
            for shard, shard_slice in iter_shard_slices(shard_ids[order])
        ]
        yield build_block_row(
            requests,
            doc_ids=block["doc_id"],
            ends=pack_numbers(ends),
            words=pack_numbers(word_indices),
            shards=pack_numbers(shard_ids),
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, including their leading spaces, and the cumulative word count at the end of each text."""
    data, offsets = flat_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(boundaries, data).dictionary_encode(), boundaries.searchsorted(
        offsets[1:]
    )


def _dictionary_encode_words(
    words: pa.DictionaryArray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word indices, the vocabulary they refer to, and the shard of each vocabulary entry.

    The vocabulary is sorted by descending frequency, then shard, then word, so that all three arrays compress best.
    """
    word_indices = words.indices.to_numpy()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    shard_ids = (
        np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        % shards
    )
    sort_keys = pa.table(
        {
            "rarity": -np.bincount(word_indices),
            "shard": shard_ids,
            "word": words.dictionary,
        }
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    return inverse_permutation(order)[word_indices], vocabulary[order], shard_ids[order]


def _segment_words(model: Broadcast, questions: list[bytes]) -> Iterator[bytes]:
    """Segment each distinct word in a shard once. Responses hold the word count, tokens per word and token ids."""
    requests = pc.split_pattern(
        pa.array(map(zstandard.decompress, questions), pa.large_binary()),
        WORD_SEPARATOR,
    )
    words = requests.values.dictionary_encode()
    segmenter = SentencePieceProcessor(model_proto=model.value + NO_NORMALISATION)
    segmented = segmenter.encode(
        words.dictionary.cast(pa.large_string()).to_pylist(), num_threads=1
    )
    sizes = np.fromiter(map(len, segmented), np.int64, len(segmented))
    ids = np.fromiter(chain.from_iterable(segmented), ID_TYPE)
    starts = offsets_of(sizes)
    for start, end in pairwise(requests.offsets.to_pylist()):
        indices = words.indices[start:end].to_numpy()
        yield pack_numbers(
            np.concatenate(
                [
                    [len(indices)],
                    sizes[indices],
                    ids[concatenated_ranges(starts[indices], sizes[indices])],
                ]
            )
        )


def _assemble_ids(
    model: Broadcast, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each document's token sequence by concatenating the token ids of its words."""
    processor = SentencePieceProcessor(model_proto=model.value)
    bos, eos = (
        np.array([id_] * (id_ >= 0), ID_TYPE).tobytes()
        for id_ in (processor.bos_id(), processor.eos_id())
    )
    for block in iter_blocks(batches):
        ids, starts, sizes = _word_table(block)
        word_indices = unpack_numbers(block["words"])
        encoded = [
            bos
            + ids[concatenated_ranges(starts[doc_words], sizes[doc_words])].tobytes()
            + eos
            for doc_words in np.split(word_indices, unpack_numbers(block["ends"])[:-1])
        ]
        batch = pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": pa.array(
                    [len(row) // ID_TYPE.itemsize for row in encoded], pa.int64()
                ),
                "ids": pa.array(encoded, pa.binary()),
            }
        )
        yield (
            batch.append_column("text", _decode_ids(processor, batch["ids"]))
            if decode
            else batch
        )


def _decode_ids(processor: SentencePieceProcessor, packed: pa.Array) -> pa.Array:
    texts = (
        (
            processor.decode(np.frombuffer(row.as_py(), ID_TYPE).tolist())
            if row.is_valid
            else None
        )
        for row in packed
    )
    return pa.array(texts, pa.string(), size=len(packed))


def _word_table(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids of a block's distinct words, plus the offset and token count for each word index."""
    sizes = [np.empty(0, np.int64)]
    ids = [np.empty(0, ID_TYPE)]
    for response in block["answers"]:
        payload = unpack_numbers(response["payload"])
        sizes.append(payload[1 : payload[0] + 1])
        ids.append(payload[payload[0] + 1 :])
    sizes = np.concatenate(sizes)
    positions = inverse_permutation(
        np.argsort(unpack_numbers(block["shards"]), kind="stable")
    )
    return np.concatenate(ids), offsets_of(sizes)[positions], sizes[positions]
