"""Detect benchmark contamination in documents using approximate substring matching.

An item that may differ by ``k`` edits is split into ``k + 1`` segments, at least one of which must match exactly. An
Aho-Corasick automaton finds all segments in a single pass over a text, and Myers' bit-parallel algorithm (1999) then
computes the edit distance around each hit.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from unicodedata import east_asian_width

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starmill.llm.arrays import make_text_udf
from starmill.llm.documents import document_key, join_document_results
from starmill.sources.scratch import materialize

MATCH = "struct<item_id: long, distance: int>"
MIN_CHARS = 40

_INSIDE_NUMBER = re.compile(r"(?<=\d)[.,]\d|(?<=\d[.,])\d")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 5,
    min_chars: int = MIN_CHARS,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Flag documents that contain benchmark items, adding ``contaminated`` and ``matches`` columns.

    ``matches`` lists each matched ``item_id`` with its minimum edit ``distance``, sorted by id. Case and whitespace
    are normalized before matching. Rows are evaluated independently, so duplicate rows get identical results. A null
    or empty text is never contaminated.

    Args:
        docs: The documents to scan.
        benchmark: Test items with ``item_id`` and ``text`` columns. Several texts may share an id, including null;
            the closest match is reported. Null items, blank items and an empty benchmark match nothing.
        error_percent: Maximum number of edits as a percentage of the item's length, rounded down.
        min_chars: Items shorter than this must match exactly and at word boundaries, since fuzzy matching would give
            false positives. Punctuation is a boundary except inside a number, so "3" does not match "3.5".
        block_chars: Approximate size of each broadcast block of the benchmark. Each block takes one pass over the
            documents. Does not affect the result.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    block_matches = [
        _match_block(docs, block, error_percent, max(min_chars, 1))
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    closest = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc", "item_id")
        .agg(F.min("distance").alias("distance"))
    )
    matches = closest.groupBy("doc").agg(
        sort_array(collect_list(struct("item_id", "distance"))).alias("found")
    )

    def build_result(doc_matches: Column) -> Column:
        matches_or_empty = coalesce(doc_matches, array().cast(f"array<{MATCH}>"))
        return struct(
            doc_matches.isNotNull().alias("contaminated"),
            matches_or_empty.alias("matches"),
        )

    return join_document_results(docs, materialize(matches), build_result)


def with_item_lines(benchmark: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Expand the benchmark with fragments of each item, under the same ``item_id``.

    Use this on a corpus that has had lines removed, where only part of a leaked item may remain. The fragments are
    each line, plus the first and last lines joined, since those become adjacent once the lines between are removed.
    Fragments shorter than ``min_chars`` after whitespace normalization, such as "None of the above", are skipped
    because they also occur in clean text by chance.
    """
    normalized = regexp_replace("text", r"(?U)[^\S\n]+", " ")
    lines = array_remove(
        transform(split(normalized, "\n"), lambda line: trim(line)), ""
    )
    first_and_last = when(
        size(lines) > 2, concat_ws(" ", element_at(lines, 1), element_at(lines, -1))
    )
    fragments = F.filter(
        array_append(lines, first_and_last),
        lambda fragment: length(fragment) >= min_chars,
    )
    return benchmark.select(
        "item_id", explode(array_union(array("text"), fragments)).alias("text")
    )


def least_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text."""
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_bit:
            distance += 1
        elif horiz_neg & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class _PieceIndex:
    """Aho-Corasick index over a block of items, mapping each segment to its items and its offsets in them."""

    def __init__(
        self,
        items: Iterable[tuple[int | None, str]],
        error_percent: int,
        min_chars: int,
    ) -> None:
        normalized = ((item_id, _fold(text)) for item_id, text in items)
        self._min_chars = min_chars
        self._items = [
            (
                item_id,
                text,
                len(text) * error_percent // 100 if len(text) >= min_chars else 0,
            )
            for item_id, text in normalized
            if text
        ]
        postings_by_segment = defaultdict(list)
        for item_index, (_, text, max_edits) in enumerate(self._items):
            for start, end in pairwise(
                len(text) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                postings_by_segment[text[start:end]].append((item_index, end - 1))
        self._automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int | None, int]]:
        """Return the id and edit distance of each item found in the text within its edit limit."""
        if not self._items:
            return []
        text = _fold(text)
        candidate_starts = defaultdict(set)
        for end_index, postings in self._automaton.iter(text):
            for item_index, offset in postings:
                candidate_starts[item_index].add(end_index - offset)
        results = []
        for item_index, starts in candidate_starts.items():
            item_id, item, max_edits = self._items[item_index]
            if len(item) < self._min_chars:
                if not all(
                    _is_inside_word(text, pos) or _is_inside_word(text, pos + len(item))
                    for pos in starts
                ):
                    results.append((item_id, 0))
                continue
            windows = _merge_windows(
                (max(start - max_edits, 0), start + len(item) + max_edits)
                for start in sorted(starts)
            )
            distance = min(
                least_edit_distance(item, text[start:end]) for start, end in windows
            )
            if distance <= max_edits:
                results.append((item_id, distance))
        return results


def _fold(text: str) -> str:
    return " ".join(text.casefold().split())


def _is_inside_word(text: str, pos: int) -> bool:
    """Return whether splitting the text before ``pos`` would break a word or a number.

    East Asian wide characters are written without spaces, so each of them counts as a word boundary.
    """
    if not 0 < pos < len(text):
        return False
    in_word = all(
        char.isalnum() and east_asian_width(char) != "W"
        for char in text[pos - 1 : pos + 1]
    )
    return in_word or _INSIDE_NUMBER.match(text, pos) is not None


def _merge_windows(windows: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge sorted windows that overlap, so that no character is verified twice for the same item."""
    start, end = next(windows)
    for next_start, next_end in windows:
        if next_start > end:
            yield start, end
            start = next_start
        end = next_end
    yield start, end


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[Sequence[tuple]]:
    """Hash-partition the items into blocks of about ``block_chars`` characters and collect one block at a time."""
    items = benchmark.select(col("item_id").cast("long"), "text").dropna(subset="text")
    num_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // block_chars + 1
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).distinct()
        yield [tuple(item) for item in block_items.collect()]


def _match_block(
    docs: DataFrame, items: Sequence[tuple], error_percent: int, min_chars: int
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
    matches = make_text_udf(
        lambda: _PieceIndex(broadcast_items.value, error_percent, min_chars).matches,
        f"array<{MATCH}>",
    )
    try:
        scanned = docs.select(document_key().alias("doc"), matches.alias("matches"))
        return materialize(scanned.select("doc", inline("matches")))
    finally:
        broadcast_items.unpersist()
