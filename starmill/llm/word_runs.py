"""Find word n-grams (runs) that duplicate an earlier n-gram, at any position.

An n-gram's anchor is its phrase with the smallest hash, known as a minimizer (Roberts et al., 2004). Equal n-grams
have equal anchors, so an n-gram whose anchor occurs only once cannot be a duplicate and need not be shuffled.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    least,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starmill.llm.anchors import runs_by_anchor_position, extend_hashes
from starmill.llm.arrays import flat_bytes, offsets_of, chunk_slices
from starmill.llm.documents import document_key, text_or_empty
from starmill.sources.scratch import materialize

# A word ends at whitespace or a full-width sentence terminator. The full match includes surrounding whitespace, so
# concatenating the matches reproduces the text. The capture group holds only the word.
WORD = r"""(?!\z)\s*+([^\s。！？]*+(?:[。！？]["')\]]*+)?)\s*+"""
CHUNK_BYTES = 1 << 19

_FULL_WIDTH_END = re.compile(r"""(?:。|！|？)["')\]]*""".encode())
_DOC = "doc struct<id: long, variant: long>"


def repeated_run_starts(docs: DataFrame, size: int) -> DataFrame:
    """Return each ``doc`` that repeats earlier ``size``-word n-grams, with the ascending ``starts`` of the repeats."""
    texts = docs.select(document_key().alias("doc"), "text")
    data = make_valid_utf8(text_or_empty()).cast("binary").alias("data")
    anchor_ranges = materialize(
        texts.select("doc", data).mapInArrow(
            partial(_anchor_ranges, size), f"{_DOC}, anchor long, start int, end int"
        )
    )
    repeated_anchors = materialize(
        anchor_ranges.groupBy("anchor")
        .count()
        .filter(col("count") > 1)
        .select("anchor")
    )
    by_doc = anchor_ranges.join(repeated_anchors, "anchor", "left_semi").groupBy("doc")
    candidate_ranges = by_doc.agg(
        sort_array(collect_set(struct("start", "end"))).alias("stretches")
    )
    candidate_docs = materialize(texts.join(candidate_ranges, "doc"))

    starts = flatten(
        transform("stretches", lambda bounds: sequence(bounds["start"], bounds["end"]))
    )
    fingerprint_input = candidate_docs.select("doc", data, starts.alias("starts"))
    ngrams = fingerprint_input.mapInArrow(
        partial(_fingerprint_runs, size), f"{_DOC}, start int, high long, low int"
    )
    first_occurrences = ngrams.groupBy("high", "low").agg(
        F.min(struct("doc", "start")).alias("first")
    )
    first_starts = materialize(
        first_occurrences.groupBy("first.doc").agg(
            collect_list("first.start").alias("originals")
        )
    )
    joined = (
        candidate_docs.select("doc", "stretches")
        .distinct()
        .join(first_starts, "doc", "left")
    )
    duplicates = joined.select(
        "doc", array_except(starts, coalesce("originals", array())).alias("starts")
    )
    return duplicates.filter(F.size("starts") > 0)


def covered_word_positions(starts: Column, size: int) -> Column:
    """Return the distinct word positions covered by the n-grams at ``starts``, which must be in ascending order."""
    return flatten(
        transform(
            starts,
            lambda start, i: sequence(
                start, least(start + size, get(starts, i + 1)) - 1
            ),
        )
    )


def _split_words(text: bytes) -> list[bytes]:
    """Split text into the words that ``WORD`` matches. Whitespace-only text yields one empty word."""
    return (_FULL_WIDTH_END.sub(rb"\g<0> ", text).split() or [b""]) if text else []


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    """Yield chunks of documents with their flattened word list and each document's offset into it."""
    for batch in batches:
        for chunk in chunk_slices(flat_bytes(batch["data"])[1], CHUNK_BYTES):
            docs = batch[chunk]
            words = [_split_words(text) for text in docs["data"].to_pylist()]
            yield docs, list(chain.from_iterable(words)), offsets_of(
                np.fromiter(map(len, words), np.int64)
            )


def _anchor_ranges(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``anchor`` in a text with the inclusive range (``start``, ``end``) of its n-gram start positions."""
    width = max(size // 3, 1)
    for docs, words, offsets in _tokenize_batches(batches):
        if len(words) < size:
            continue
        phrase_hashes = extend_hashes(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), 1, width
        )
        # Ties go to the leftmost phrase, so equal n-grams in one text fall in different ranges even if they overlap.
        doc_indices, anchors, starts, ends = runs_by_anchor_position(
            phrase_hashes, offsets, size, width
        )
        bounds = {"start": starts.astype(np.int32), "end": (ends - 1).astype(np.int32)}
        yield pa.record_batch(
            {"doc": docs["doc"].take(doc_indices), "anchor": anchors, **bounds}
        )


def _fingerprint_runs(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the 96-bit fingerprint of the n-gram at each of a text's ``starts``."""
    for docs, words, offsets in _tokenize_batches(batches):
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["starts"].value_lengths().to_numpy()
        )
        starts = docs["starts"].flatten().to_numpy()
        joined_words, byte_offsets = b" ".join(words), offsets_of(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        start_indices = offsets[doc_indices] + starts
        bounds = zip(
            byte_offsets[start_indices].tolist(),
            (byte_offsets[start_indices + size] - 1).tolist(),
        )
        digest_halves = np.frombuffer(
            b"".join(
                [xxh3_128_digest(joined_words[start:end]) for start, end in bounds]
            ),
            "<i8",
        )
        fingerprints = {
            "high": digest_halves[::2].astype(np.int64),
            "low": digest_halves[1::2].astype(np.int32),
        }
        yield pa.record_batch(
            {"doc": docs["doc"].take(doc_indices), "start": starts, **fingerprints}
        )
