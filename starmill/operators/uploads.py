"""Parse uploaded CSV files from rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

Each file has its own header. Headers are reduced to column positions and joined to the lines, so files of any
size are parsed in parallel and a malformed line does not affect other lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starmill.functions.conditions import any_of, holds
from starmill.functions.parsing import (
    ISO_ONLY,
    LocalFormats,
    parse_canonical,
    split_fields,
    split_header,
)
from starmill.functions.text import empty_to_null
from starmill.operators.joins import lookup, materialize_if_large
from starmill.operators.routing import Intake
from starmill.sources.scratch import materialize

OK, BAD_VALUE = "ok", "bad_value"
LINE_KEY = ["file_name", "line_no"]
MISSING_MARKERS = ("", "NA", "null")
# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = ("empty", "integer", "float", "text")


def headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line, if present, into ``names``, which is null if the line is empty or badly quoted."""
    return lines.filter(col("line_no") == 1).select(
        "file_name", split_header("line_text").alias("names")
    )


def detect_header_drift(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Return sorted arrays of ``missing`` and ``extra`` header names for every file."""
    file_headers = (
        lines.select("file_name").distinct().join(headers(lines), "file_name", "left")
    )
    actual = coalesce("names", array())
    expected = lit(list(expected_columns))
    return file_headers.select(
        "file_name",
        sort_array(array_except(expected, actual)).alias("missing"),
        sort_array(array_except(actual, expected)).alias("extra"),
    )


def map_fields_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each data line with a ``status`` and, if it is ``ok``, a ``record`` struct of ``columns`` as strings.

    The status is ``bad_header`` if the file's header lacks a requested column, and ``bad_record`` if the line is
    badly quoted or its field count differs from the header's. Empty fields become null.
    """
    positions = array(*(array_position("names", name).cast("int") for name in columns))
    layouts = headers(lines).select(
        "file_name", size("names").alias("width"), positions.alias("positions")
    )
    split_df = _split_data_lines(lines, layouts)
    status = (
        when(~holds(array_min("positions") > 0), "bad_header")
        .when(~_has_expected_field_count(), "bad_record")
        .otherwise(OK)
    )
    record = struct(
        *(
            empty_to_null(get("fields", col("positions")[index] - 1)).alias(name)
            for index, name in enumerate(columns)
        )
    )
    return split_df.select(
        *lines.columns,
        status.alias("status"),
        when(status == OK, record).alias("record"),
    )


def parse_records(
    lines: DataFrame, schema: StructType, formats: LocalFormats = ISO_ONLY
) -> DataFrame:
    """Apply ``map_fields_by_header`` and parse records to ``schema``, marking lines with any malformed value.

    These lines get the status ``bad_value`` and keep their raw fields in ``texts`` for reparsing without the header.
    """
    mapped_df = map_fields_by_header(lines, schema.names).withColumnRenamed(
        "record", "texts"
    )
    typed_df = _with_typed_record(mapped_df, schema, formats)
    status = when(_is_malformed(schema), BAD_VALUE).otherwise(col("status"))
    return typed_df.select(
        *lines.columns,
        status.alias("status"),
        when(status == OK, col("record")).alias("record"),
        when(status == BAD_VALUE, col("texts")).alias("texts"),
    )


def route_records(
    records: DataFrame, intake: Intake, batch_id: int | None = None
) -> None:
    """Write valid records with their file name and line number, and quarantine the rest with their text and reason."""
    detail_cols = records.drop("status", "record").columns
    intake.route(
        records,
        is_good=col("status") == OK,
        accepted_columns=[*LINE_KEY, "record.*"],
        quarantine_columns=[*detail_cols, col("status").alias("reason")],
        batch_id=batch_id,
    )


def replay_quarantine(
    intake: Intake, schema: StructType, formats: LocalFormats
) -> None:
    """Retry lines rejected by ``parse_records`` with additional formats, moving valid ones to the accepted table.

    A record is appended only if its line key is not already in the table, and is removed from quarantine afterwards.
    The replay is therefore idempotent: an interrupted or repeated run never duplicates or loses records.
    """
    quarantined_df = intake.quarantine.read()
    parsed_df = _with_typed_record(quarantined_df, schema, formats)
    is_recovered = (col("reason") == BAD_VALUE) & ~_is_malformed(schema)
    recovered_df = materialize(
        parsed_df.filter(is_recovered).select(*LINE_KEY, "record.*")
    )
    if recovered_df.isEmpty():
        return
    # Semi-join on the recovered keys first, so the accepted table is scanned without a shuffle.
    existing_keys = lookup(
        intake.accepted.read().select(LINE_KEY),
        recovered_df.select(LINE_KEY),
        LINE_KEY,
        "left_semi",
    )
    intake.accepted.append(recovered_df.join(existing_keys, LINE_KEY, "left_anti"))
    intake.quarantine.replace(
        parsed_df.filter(~is_recovered).select(quarantined_df.columns)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count missing and present values for each file and column position."""
    file_headers = materialize_if_large(headers(lines))
    split_df = _split_data_lines(
        lines, file_headers.select("file_name", size("names").alias("width"))
    )
    cells = split_df.select(
        "file_name",
        posexplode(when(_has_expected_field_count(), col("fields"))).alias(
            "index", "text"
        ),
    )
    text = col("text")
    type_index = (
        when(text.isin(*MISSING_MARKERS), INFERRED_TYPES.index("empty"))
        .when(text.rlike(r"\A-?[0-9]{1,18}\z"), INFERRED_TYPES.index("integer"))
        .when(text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), INFERRED_TYPES.index("float"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    column_stats = cells.groupBy("file_name", "index").agg(
        count_if(text.isin(*MISSING_MARKERS)).alias("missing_values"),
        count_if(~text.isin(*MISSING_MARKERS)).alias("present_values"),
        F.max(type_index).alias("widest"),
    )
    return (
        file_headers.select(
            "file_name", posexplode("names").alias("index", "column_name")
        )
        .join(column_stats, ["file_name", "index"], "left")
        .fillna(0, ["missing_values", "present_values", "widest"])
        .select(
            "file_name",
            (col("index") + 1).alias("column_no"),
            "column_name",
            "missing_values",
            "present_values",
            lit(list(INFERRED_TYPES))[col("widest")].alias("inferred_type"),
        )
    )


def _with_typed_record(
    df: DataFrame, schema: StructType, formats: LocalFormats
) -> DataFrame:
    parsed_fields = (
        parse_canonical(
            formats.respell(col("texts")[field.name], field.dataType), field.dataType
        ).alias(field.name)
        for field in schema
    )
    return df.withColumn("record", struct(*parsed_fields))


def _is_malformed(schema: StructType) -> Column:
    return any_of(
        col("texts")[name].isNotNull() & col("record")[name].isNull()
        for name in schema.names
    )


def _split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    return lookup(
        data_lines, materialize_if_large(layouts), ["file_name"], "left"
    ).withColumn("fields", split_fields("line_text"))


def _has_expected_field_count() -> Column:
    return holds(array_size("fields") == col("width"))
