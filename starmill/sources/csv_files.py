"""Read and write UTF-8 CSV files with a header, preserving string values exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starmill.functions import quoted
from starmill.functions.parsing import (
    ISO_ONLY,
    LocalFormats,
    is_complete_record,
    parse_lossless,
)

# RFC 4180: quotes inside a field are doubled, and surrounding whitespace is part of the value.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Options that Spark's built-in reader needs to read the output of ``write_csv``.
READER_OPTIONS = _DIALECT | {
    "multiLine": True,
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Compressed and multiline files are not splittable, so keep each part file small enough for one task.
ROWS_PER_PART = 1_000_000


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing columns declared in its schema."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    formats: LocalFormats = ISO_ONLY,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header.

    With a schema, columns are matched by header name, extra columns are dropped, and a missing column or malformed
    value raises an error. Values must be in ISO format or match ``formats``. Without a schema, Spark infers the
    types in an extra pass. Only empty fields are read as null.

    A file with line breaks inside quotes must be parsed by a single task. If ``multiline`` is not set, an extra scan
    of the raw lines detects them, so that all other files can be split across tasks.
    """
    if multiline is None:
        multiline = not _has_single_line_records(spark, path)
    reader = spark.read.options(
        **_DIALECT, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    header = read_header(spark, path)
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    raw_df = reader.csv(
        path, schema=StructType([StructField(name, StringType()) for name in header])
    )
    return raw_df.select(*(_parse_column(field, path, formats) for field in schema))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory."""
    return spark.read.options(**_DIALECT).csv(path).columns


def write_csv(table: DataFrame, path: str, compression: str = "none") -> None:
    """Write a table to a new directory of part files. Nulls and empty strings are both written as empty fields."""
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    string_columns = {
        field.name: col(quoted(field.name)).cast("string")
        for field in table.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    quote_options = {"emptyValue": ""}
    if len(table.columns) == 1:
        # With a single column, an empty or whitespace-only value would produce a blank line, which readers skip.
        string_columns = {
            name: coalesce(col(quoted(name)).cast("string"), lit(""))
            for name in table.columns
        }
        quote_options = {"quoteAll": True}
    writer = table.withColumns(string_columns).write.options(
        **_DIALECT, **quote_options, maxRecordsPerFile=ROWS_PER_PART
    )
    writer.csv(path, compression=compression)


def _has_single_line_records(spark: SparkSession, path: str) -> bool:
    line = col("value")
    # A whitespace-only line is a valid value, but single-line mode would skip it.
    is_whitespace_only = (F.ascii(line) <= ord(" ")) & line.rlike(r"\A[\x00-\x20]+\z")
    return (
        spark.read.text(path)
        .filter(~is_complete_record(line) | is_whitespace_only)
        .count()
        == 0
    )


def _parse_column(field: StructField, path: str, formats: LocalFormats) -> Column:
    raw_value = col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        return raw_value
    error_message = concat(lit(f"malformed {field.name} in {path}: "), raw_value)
    parsed_value = coalesce(
        parse_lossless(formats.respell(raw_value, field.dataType), field.dataType),
        raise_error(error_message),
    )
    return when(raw_value.isNotNull(), parsed_value).alias(field.name)
