"""Bounded edit distance as a column expression, using Hyyrö's banded variant of Myers' bit-vector algorithm."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bitwise_not,
    get,
    getbit,
    least,
    lit,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from starmill.llm.documents import let

MAX_BOUND = 14


def bounded_edit_distance(left: Column, right: Column, bound: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, capped at ``bound + 1``.

    Only the ``2 * bound + 1`` diagonals around the main diagonal affect the result, and they fit in one integer. The
    common prefix and suffix are stripped first, so the cost scales with the span from the first to the last difference.
    """
    if not 0 <= bound <= MAX_BOUND:
        raise ValueError(f"the bound must be from 0 to {MAX_BOUND}")
    pair = array(left, right)
    trimmed = let(
        let(pair, _reversed_after_common_prefix), _reversed_after_common_prefix
    )
    char_arrays = transform(trimmed, lambda text: array_remove(split(text, ""), ""))
    return let(
        char_arrays, lambda arrays: _banded_distance(arrays[0], arrays[1], bound)
    )


def _reversed_after_common_prefix(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings. This preserves their edit distance."""

    def common_prefix_length(max_length: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            left, right = (substr(pair[side], length + 1, step) for side in (0, 1))
            return when(
                (step <= max_length - length) & (left == right), length + step
            ).otherwise(length)

        return aggregate(
            lit([1 << power for power in reversed(range(31))]), lit(0), extend_prefix
        )

    prefix_length = let(
        least(F.length(pair[0]), F.length(pair[1])), common_prefix_length
    )
    return let(
        prefix_length,
        lambda length: transform(pair, lambda text: reverse(substr(text, length + 1))),
    )


def _banded_distance(row_chars: Column, column_chars: Column, bound: int) -> Column:
    """Compute the edit distance between two character arrays within a diagonal band.

    Bit ``b`` of each vector represents the cell ``b - bound`` rows below the main diagonal.
    """
    width = 2 * bound + 1
    band_mask = (1 << width) - 1
    upper_mask = (1 << bound) - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(
        column: Column, vert_pos: Column, vert_neg: Column, distance: Column
    ) -> Column:
        return struct(
            column.alias("column"),
            vert_pos.alias("rises"),
            vert_neg.alias("falls"),
            distance.alias("distance"),
        )

    def advance(state: Column, char: Column) -> Column:
        vert_pos = state["rises"]
        vert_neg = state["falls"]

        def compute_diag_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(vert_pos)
            return (
                carried.bitwiseOR(match_mask).bitwiseOR(vert_neg).bitwiseAND(band_mask)
            )

        def compute_next_state(diag_zero: Column) -> Column:
            horiz_pos = vert_neg.bitwiseOR(bitwise_not(diag_zero.bitwiseOR(vert_pos)))
            shifted = shiftright(diag_zero, 1)
            return make_state(
                state["column"] + 1,
                diag_zero.bitwiseAND(vert_pos)
                .bitwiseOR(bitwise_not(shifted.bitwiseOR(horiz_pos)))
                .bitwiseAND(band_mask),
                shifted.bitwiseAND(horiz_pos),
                state["distance"] + 1 - getbit(diag_zero, length_diff + bound),
            )

        match_mask = sum(
            when(
                get(row_chars, state["column"] + (bit - bound)) == char, 1 << bit
            ).otherwise(0)
            for bit in range(width)
        )
        return when(state["distance"] > bound, state).otherwise(
            let(let(match_mask, compute_diag_zero), compute_next_state)
        )

    initial = make_state(
        lit(0),
        lit(band_mask - upper_mask),
        lit(upper_mask),
        least(F.abs(length_diff), lit(bound + 1)),
    )
    return aggregate(column_chars, initial, advance)["distance"]
