"""Typed tables in Spark's catalog."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from starmill.functions import quoted
from starmill.quality.constraints import TableSpec
from starmill.sources.ddl import build_external_table_ddl, sql_string_literal
from starmill.sources.files import unique_name
from starmill.sources.parquet import COMPACT_WRITE_OPTIONS

_BUCKET_COLUMN = "_bucket"


class Namespace:
    """A catalog schema whose Parquet tables are stored under one directory. It is created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {sql_string_literal(location)}"
        )

    def qualified(self, table_name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def read(self, table_name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(table_name))

    def read_by_split(self, table_name: str) -> DataFrame:
        """Read a table's files directly, ignoring its bucketing.

        Grouping a bucketed table by its key avoids a shuffle but assigns each bucket to a single task, regardless of
        skew. Reading the files directly uses normal input splits and shuffles only partial aggregates.
        """
        table_metadata = dict(
            row[:2]
            for row in self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table_name)}"
            ).collect()
        )
        return self.spark.read.schema(self.read(table_name).schema).parquet(
            table_metadata["Location"]
        )

    def expose(
        self,
        name: str,
        path: str,
        schema: StructType,
        file_format: str,
        options: Mapping[str, object],
    ) -> None:
        """Register a directory as the view ``name``, replacing any previous one regardless of its schema or format.

        The directory gets its own external table, and the view is atomically replaced to select from that table.
        """
        external_table = self.qualified(unique_name(name))
        self.spark.sql(
            f"CREATE TABLE {external_table} {build_external_table_ddl(path, schema, file_format, options)}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {external_table}"
        )

    def create_table(self, spec: TableSpec) -> None:
        """Create an empty table if it does not already exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} {_build_table_ddl(spec)} "
            f"LOCATION {self._new_location(spec)}"
        )

    def load(
        self,
        spec: TableSpec,
        df: DataFrame,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> None:
        """Overwrite a table, creating it if needed.

        Rows are written to a new directory through a staging table, and the target table is then pointed at it.
        Unlike ``INSERT OVERWRITE``, this keeps the old rows readable until the write completes.
        ``derived_columns`` are computed from the other columns after the shuffle, so they are not shuffled.
        """
        self.create_table(spec)
        target_table = self.qualified(spec.name)
        staging_table = self.qualified(unique_name(spec.name))
        location = self._new_location(spec)
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {target_table} LOCATION {location}"
        )
        try:
            typed_df = df.select(
                *(col(column.name).cast(column.data_type) for column in spec.columns)
            )
            repartitioned_df = _repartition_by_bucket(
                typed_df, spec.distribution_key, spec.buckets
            ).withColumns(dict(derived_columns or {}))
            repartitioned_df.select(
                *self.spark.table(staging_table).columns
            ).write.insertInto(staging_table)
            self.spark.sql(f"ALTER TABLE {target_table} SET LOCATION {location}")
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _new_location(self, spec: TableSpec) -> str:
        return sql_string_literal(f"{self.location}/{spec.name}/{unique_name('load')}")


def _build_table_ddl(spec: TableSpec) -> str:
    columns_sql = ", ".join(
        f"{quoted(column.name)} {column.declaration()}" for column in spec.columns
    )
    options_sql = ", ".join(
        f"{sql_string_literal(name)} {sql_string_literal(value)}"
        for name, value in COMPACT_WRITE_OPTIONS.items()
    )
    ddl = f"({columns_sql}) USING parquet OPTIONS ({options_sql})"
    if spec.distribution_key is None:
        return ddl
    return f"{ddl} CLUSTERED BY ({quoted(spec.distribution_key)}) INTO {spec.buckets} BUCKETS"


def _repartition_by_bucket(
    df: DataFrame, key: str | None, num_buckets: int
) -> DataFrame:
    """Rebalance by bucket to reduce the file count, while still splitting skewed buckets across tasks."""
    if key is None:
        return df
    return (
        df.withColumn(_BUCKET_COLUMN, pmod(F.hash(key), lit(num_buckets)))
        .hint("rebalance", _BUCKET_COLUMN)
        .drop(_BUCKET_COLUMN)
    )
