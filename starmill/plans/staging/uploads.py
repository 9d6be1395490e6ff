"""Ingestion of sales CSV files uploaded by stores, provided as one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, when

from starmill.functions.parsing import LocalFormats
from starmill.operators.frames import union_with_label, union_by_name
from starmill.operators.joins import lookup, materialize_if_large
from starmill.operators.routing import Intake
from starmill.operators.uploads import (
    BAD_VALUE,
    LINE_KEY,
    OK,
    detect_header_drift,
    infer_column_types,
    parse_records,
    replay_quarantine,
    route_records,
)
from starmill.retail.tables import SALES_SCHEMA, read_table
from starmill.sources.zones import resolve_zones

# Timestamp and currency formats used in the stores' spreadsheets.
SHOP_FORMATS = LocalFormats(
    moments=("dd/MM/yyyy HH:mm",), decimal_marks=",", currency_signs=("$",)
)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the sales schema and report missing or extra columns."""

    def format_names(array_column: str) -> Column:
        return when(size(array_column) > 0, array_join(array_column, ", "))

    return detect_header_drift(
        read_table(spark, data_dir, "sales_csv_lines"), SALES_SCHEMA.names
    ).select(
        "file_name",
        (size("missing") + size("extra") == 0).alias("passed"),
        format_names("missing").alias("missing_columns"),
        format_names("extra").alias("extra_columns"),
    )


def csv_sales_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage uploaded sales as typed rows, quarantine malformed lines, and return the status of each line."""
    intake = Intake.at(spark, f"{resolve_zones(spark, root).staging}/uploaded_sales")
    route_records(
        parse_records(read_table(spark, data_dir, "sales_csv_lines"), SALES_SCHEMA),
        intake,
    )
    staged = intake.accepted.read().withColumn("status", lit(OK))
    quarantined = intake.quarantine.read().withColumnRenamed("reason", "status")
    return union_by_name([staged, quarantined]).select(
        "file_name", "line_no", "status", *SALES_SCHEMA.names
    )


def csv_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    formats: LocalFormats = SHOP_FORMATS,
) -> DataFrame:
    """Load uploads with strict parsing, then reprocess quarantined lines using locale-specific formats.

    Return the lines that initially had malformed values. Those flagged ``recovered`` include their values from the
    staging table; the rest remain quarantined.
    """
    intake = Intake.at(spark, f"{resolve_zones(spark, root).staging}/uploaded_sales")
    route_records(
        parse_records(read_table(spark, data_dir, "sales_csv_lines"), SALES_SCHEMA),
        intake,
    )

    def read_malformed_keys() -> DataFrame:
        return (
            intake.quarantine.read().filter(col("reason") == BAD_VALUE).select(LINE_KEY)
        )

    retry_keys = materialize_if_large(read_malformed_keys())
    replay_quarantine(intake, SALES_SCHEMA, formats)
    outcomes = {
        True: lookup(intake.accepted.read(), retry_keys, LINE_KEY, "left_semi"),
        False: read_malformed_keys(),
    }
    return union_with_label(outcomes, "recovered").select(
        *LINE_KEY, "recovered", *SALES_SCHEMA.names
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types from all of its values, as a starting point for defining a schema."""
    return infer_column_types(read_table(spark, data_dir, "sales_csv_lines"))
