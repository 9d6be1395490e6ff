"""Streaming ingestion of sales files from a landing directory."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmill.operators.frames import empty_frame
from starmill.operators.joins import lookup
from starmill.operators.routing import Intake
from starmill.operators.uploads import (
    OK,
    map_fields_by_header,
    detect_header_drift,
    route_records,
)
from starmill.retail.tables import SALES_SCHEMA
from starmill.sources.files import Location
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable
from starmill.streaming.batches import for_each_batch

LEDGER_COLUMNS = "file_name string, header_ok boolean, data_lines long, accepted_lines long, rejected_lines long"

_FILE_SPLIT_KEY = ("path", "split_start")
_PART_SUFFIX = r"\.part[0-9]+\z"


def ingest_uploads(
    spark: SparkSession,
    landing_dir: str,
    staging: Intake,
    ledger: VersionedTable,
    checkpoint: str,
    line_ending: str | None = None,
    batch_bytes: int | None = None,
) -> DataStreamWriter:
    """Stage each new upload's records as strings, quarantine invalid lines, and record the upload in the ledger.

    An upload is either a single file anywhere under ``landing_dir`` or a set of ``<name>.part<digits>`` files
    concatenated in name order. Its ``file_name`` is its path relative to ``landing_dir``. Empty uploads are also
    recorded. Uploads must be published atomically, by a rename. By default, all standard line endings are recognized.

    If ``batch_bytes`` is set, files that do not fit in a batch are deferred to the next one. This could split an
    upload across batches, so multipart uploads raise an error in that mode.
    """
    if not ledger.version():
        ledger.replace(empty_frame(spark, StructType.fromDDL(LEDGER_COLUMNS)))
    upload_name = _upload_name(
        Location(spark, landing_dir), allow_parts=batch_bytes is None
    )
    read_options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    text_stream = spark.readStream.options(**read_options).text(
        landing_dir, lineSep=line_ending, recursiveFileLookup=True
    )
    raw_lines = text_stream.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        indexed_lines = materialize(
            batch_df.withColumn("position", monotonically_increasing_id()), spark
        )
        lines = _number_lines(indexed_lines, upload_name)
        records = map_fields_by_header(lines, SALES_SCHEMA.names)
        route_records(records, staging, batch_id)
        # Empty files produce no rows, so they only appear in the checkpoint's file source log.
        source_files = (
            spark.read.schema("path string").json(f"{checkpoint}/sources/0").dropna()
        )
        new_uploads = (
            source_files.select(upload_name)
            .distinct()
            .join(ledger.read(), "file_name", "left_anti")
        )
        ledger.append(_ledger_entries(new_uploads, lines, records), batch_id=batch_id)

    return for_each_batch(raw_lines, checkpoint, ingest_batch)


def _number_lines(lines: DataFrame, upload_name: Column) -> DataFrame:
    """Assign 1-based line numbers within each upload without shuffling the whole upload to one task.

    Positions are consecutive within a file split, so line numbers are derived from the row counts of earlier splits.
    """
    splits = lines.groupBy(*_FILE_SPLIT_KEY).agg(
        F.min("position").alias("first_position"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy(*_FILE_SPLIT_KEY)
    ) - col("size")
    offsets = splits.withColumn("file_name", upload_name).select(
        *_FILE_SPLIT_KEY,
        "file_name",
        (lines_before + 1 - col("first_position")).alias("shift"),
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return lookup(lines, materialize(offsets), _FILE_SPLIT_KEY).select(
        "file_name", line_no, "line_text"
    )


def _ledger_entries(
    uploads: DataFrame, lines: DataFrame, records: DataFrame
) -> DataFrame:
    counts = records.groupBy("file_name").agg(
        count("*").alias("data_lines"),
        count_if(col("status") == OK).alias("accepted_lines"),
        count_if(col("status") != OK).alias("rejected_lines"),
    )
    header_checks = detect_header_drift(lines, SALES_SCHEMA.names).select(
        "file_name", (size("missing") == 0).alias("header_ok")
    )
    entries = uploads.join(header_checks, "file_name", "full").join(
        counts, "file_name", "left"
    )
    return entries.fillna(False).fillna(0)


def _upload_name(landing_dir: Location, allow_parts: bool) -> Column:
    """Derive the upload's ``file_name`` from the URI in the ``path`` column."""
    depth = urlsplit(landing_dir.qualified_uri()).path.count("/")
    encoded_name = regexp_replace(
        "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    if allow_parts:
        encoded_name = regexp_replace(encoded_name, _PART_SUFFIX, "")
    else:
        multipart_error = raise_error(
            concat(lit("batches of a limited size cannot take parts: "), "path")
        )
        encoded_name = when(
            encoded_name.rlike(_PART_SUFFIX), multipart_error
        ).otherwise(encoded_name)
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")
