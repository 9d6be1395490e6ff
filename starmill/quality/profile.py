"""Column profiling with exact statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from starmill.functions import quoted
from starmill.operators.frames import explode_records
from starmill.operators.joins import estimated_bytes
from starmill.session import SMALL_TASK_BYTES, small_tasks, temporary_settings
from starmill.sources.scratch import materialize

# The shuffled histogram can be several times larger than the input files. Small partitions are coalesced afterwards.
FILE_BYTES_PER_PARTITION = SMALL_TASK_BYTES // 4
MAX_PARTITIONS = 20_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its counts, min, max, most frequent value and, for strings, total length.

    The input is scanned once, unpivoted and counted by column and value before the shuffle. All statistics are
    derived from that histogram. Values are compared in their native type, using one value column per data type, and
    only the results are cast to strings. Each task keeps the distinct values it reads in memory, so the statistics
    are computed eagerly, in small tasks.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_cols = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    typed_nulls = {
        name: lit(None).cast(data_type) for data_type, name in value_cols.items()
    }
    unpivoted = explode_records(
        {
            "column_name": lit(field.name),
            **typed_nulls,
            value_cols[field.dataType]: quoted(field.name),
        }
        for field in df.schema
    )
    histogram = (
        df.select(unpivoted).groupBy("column_name", *value_cols.values()).count()
    )

    frequency = col("count")
    has_value = coalesce(
        *(when(col(name).isNotNull(), True) for name in value_cols.values()), lit(False)
    )
    value = when(has_value, struct(*value_cols.values()))
    string_length = (
        length(value_cols[StringType()]) if StringType() in value_cols else lit(0)
    )
    stats = histogram.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(~has_value, frequency)).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.min(when(has_value, struct(-frequency, *value_cols.values()))).alias(
            "commonest"
        ),
        F.max(when(has_value, frequency)).alias("top_count"),
        F.sum(string_length * frequency).alias("total_chars"),
    )

    count_cols = [
        "row_count",
        "null_count",
        "distinct_count",
        "top_count",
        "total_chars",
    ]
    return (
        _declared_columns(df)
        .join(_compute_in_small_tasks(stats, df), "column_name", "left")
        .fillna(0, count_cols)
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            _as_text(col("lowest"), value_cols).alias("min_value"),
            _as_text(col("highest"), value_cols).alias("max_value"),
            _as_text(col("commonest"), value_cols).alias("top_value"),
            "top_count",
            when(col("is_text"), col("total_chars")).alias("total_chars"),
        )
    )


def _compute_in_small_tasks(stats: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``stats``, scaling the number of tasks with the size of ``df`` to keep each task small."""
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        min(estimated_bytes(df) // FILE_BYTES_PER_PARTITION, MAX_PARTITIONS)
        if df.inputFiles()
        else 0
    )
    with small_tasks(spark), temporary_settings(
        spark, {conf_key: str(max(num_partitions, int(spark.conf.get(conf_key))))}
    ):
        return materialize(stats)


def _declared_columns(df: DataFrame) -> DataFrame:
    """Return one row per schema column, so that an empty DataFrame still has a profile."""
    columns = explode_records(
        {"column_name": lit(field.name), "is_text": lit(field.dataType == StringType())}
        for field in df.schema
    )
    return df.sparkSession.range(1, numPartitions=1).select(columns)


def _as_text(value: Column, value_cols: dict[DataType, str]) -> Column:
    """Cast the struct's only non-null field to a string, dropping fractional seconds from NTZ timestamps."""
    strings = {
        data_type: value[name].cast("string") for data_type, name in value_cols.items()
    }
    return coalesce(
        *(
            substring_index(text, ".", 1) if data_type == TimestampNTZType() else text
            for data_type, text in strings.items()
        )
    )
