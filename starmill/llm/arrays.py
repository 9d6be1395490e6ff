"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmill.llm.documents import text_or_empty

# Fibonacci hashing constant (2**64 divided by the golden ratio), which mixes low bits into high bits.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    func_factory: Callable[[], Callable[[str], object]], return_type: str
) -> Column:
    """Apply a function to the ``text`` column as an Arrow UDF. ``func_factory`` creates the function once per task.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are decoded as replacement characters.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(
                [func(text.as_py().decode(errors="replace")) for text in texts],
                arrow_type,
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(
        text_or_empty().cast("binary")
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays changes value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def inverse_permutation(permutation: np.ndarray) -> np.ndarray:
    """Invert a permutation, mapping each value to its index."""
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group consecutive items into slices with a total size of about ``chunk_size``, without splitting any item."""
    bounds = [*run_starts(offsets[:-1] // chunk_size).tolist(), len(offsets) - 1]
    return map(slice, bounds, bounds[1:])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
