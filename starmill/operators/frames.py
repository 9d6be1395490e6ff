"""Helpers for unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from starmill.functions import ColumnOrName, as_column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select``, ``groupBy`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate per column, keeping the column names, to roll up partial totals."""
    return [F.sum(name).alias(name) for name in names]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``label_col``."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return one row per DataFrame, with its ``table_name`` and its row count in ``count_col``."""
    return union_with_label(
        {name: df.agg(count("*").alias(count_col)) for name, df in dfs.items()},
        "table_name",
    )


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Build a generator column that emits one row per record, so a single scan can cover many columns or rules."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
