"""Parquet write options for large tables."""

from pyspark.sql import DataFrame

from starmill.session import SMALL_TASK_BYTES

# Zstandard compresses IDs, keys and timestamps much better than Spark's default codec.
# Small row groups allow a file to be split across small tasks.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(SMALL_TASK_BYTES),
}


def get_compact_write_options(df: DataFrame) -> dict[str, str]:
    """Return ``COMPACT_WRITE_OPTIONS`` with dictionary encoding disabled for timestamp columns.

    Timestamps have high cardinality and compress better without a dictionary.
    """
    timestamp_columns = (
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    )
    return {
        **COMPACT_WRITE_OPTIONS,
        **{f"parquet.enable.dictionary#{name}": "false" for name in timestamp_columns},
    }
