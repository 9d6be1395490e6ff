"""Build and merge multi-string Burrows-Wheeler transforms (BWTs), following Holt and McMillan (2014).

Row ``r`` of a BWT corresponds to the ``r``-th smallest suffix of its strings and stores the preceding symbol.
Each string ends in its own terminator. Terminators sort before all other symbols, in string order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starmill.llm.arrays import offsets_of

TERMINATOR = 0
SYMBOL_TYPE = np.dtype("<u2")


class MergedBWT(NamedTuple):
    """Multiple BWTs merged into a single suffix order. Each array has one entry per merged row.

    Attributes:
        string: Index of the suffix's source string, numbered across all shards.
        remaining: Suffix length, excluding the terminator.
        common: Length of the longest common prefix (LCP) with the previous row, rounded down to a pass depth.
    """

    string: np.ndarray
    remaining: np.ndarray
    common: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the byte strings delimited by ``offsets``. Byte ``b`` is encoded as symbol ``b + 1``."""
    n_strings = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )
    return np.maximum(
        symbols[_suffix_array(symbols) - 1] - (n_strings - 1), TERMINATOR
    ).astype(SYMBOL_TYPE)


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Merge BWTs so that their suffixes are sorted by the first ``depth`` symbols, without the original text.

    The initial interleave is sorted by the first symbol. Each pass ranks the suffixes by prefix and breaks ties by
    the rank of the suffix that follows that prefix. It advances along the next-suffix links by the depth already
    sorted, so each pass doubles the depth where the original algorithm adds one. Row order within a shard is
    preserved: a pass only merges the shards' sorted runs and never re-sorts suffixes.
    """
    first_symbols, next_row, string_ids, suffix_lengths = _links(shards)
    rank = first_symbols.astype(np.int64)
    sorted_depth = 1
    prefix_end = np.arange(len(first_symbols))
    order, rank, matches_previous = _interleave(rank)
    lcp = matches_previous.astype(np.int32)
    for target_depth in _depths(depth):
        continuation = (
            next_row[prefix_end] if target_depth == 2 * sorted_depth else prefix_end
        )
        order, rank, matches_previous = _interleave(rank << 32 | rank[continuation])
        lcp[matches_previous] = sorted_depth = target_depth
        prefix_end = prefix_end[continuation]
    suffix_lengths = suffix_lengths[order]
    return MergedBWT(string_ids[order], suffix_lengths, np.minimum(lcp, suffix_lengths))


def _depths(depth: int) -> list[int]:
    """Return the sort depth after each pass. Each is twice the previous depth, or one less than that."""
    return [*_depths((depth + 1) // 2), depth] if depth > 1 else []


def _interleave(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the shards' sorted keys.

    Return the sort order, each row's dense rank, and a mask of the sorted keys that equal their predecessor.
    """
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    matches_previous = np.append(False, sorted_keys[1:] == sorted_keys[:-1])
    rank = np.empty_like(order)
    rank[order] = np.cumsum(~matches_previous)
    return order, rank, matches_previous


def _links(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Return the first symbol, next-suffix row, string ID and suffix length for each row of the concatenated shards.

    Uses the LF mapping: the k-th occurrence of a symbol in a BWT is its k-th occurrence in the sorted first column.
    Traversing backward from all terminators at once visits every suffix. Each terminator row links to itself.
    """
    starts = offsets_of([len(shard) for shard in shards])
    bwt = np.concatenate(shards)
    next_row = np.concatenate(
        [
            start + np.argsort(shard, kind="stable")
            for start, shard in zip(starts, shards)
        ]
    )
    first_symbols = bwt[next_row]
    prev_row = np.empty_like(next_row)
    prev_row[next_row] = np.arange(len(next_row))

    string_ids = np.empty(len(first_symbols), np.int32)
    suffix_lengths = np.empty(len(first_symbols), np.int32)
    rows = np.flatnonzero(first_symbols == TERMINATOR)
    next_row[rows] = rows
    active_ids, length = np.arange(len(rows)), 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows] = active_ids, length
        has_previous = bwt[rows] != TERMINATOR
        rows = prev_row[rows[has_previous]]
        active_ids = active_ids[has_previous]
        length = length + 1
    return first_symbols, next_row, string_ids, suffix_lengths


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling, packing as many ranks as fit into each integer sort key."""
    n_symbols = len(symbols)
    rank_bits = max(n_symbols - 1, int(symbols.max()), 1).bit_length()
    ranks_per_key = max(64 // rank_bits - 1, 2)
    rank, depth = symbols.astype(np.uint64), 1
    while True:
        keys = rank.copy()
        for step in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[: max(n_symbols - step, 0)] |= rank[step:]
        order, keys = _sorted_with_order(keys, 64 - ranks_per_key * rank_bits)
        key_changed = np.append(False, keys[1:] != keys[:-1])
        if key_changed[1:].all():
            return order
        rank[order] = np.cumsum(key_changed)
        depth *= ranks_per_key


def _sorted_with_order(
    keys: np.ndarray, spare_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the spare bits when they fit.
    """
    if len(keys) > 1 << spare_bits:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << spare_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << spare_bits) - 1).view(np.int64), packed >> spare_bits
