"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmill.functions import quoted
from starmill.session import temporary_settings
from starmill.sources.ddl import build_external_table_ddl
from starmill.sources.files import Location, ManagedFolder, unique_name
from starmill.sources.parquet import get_compact_write_options

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BUCKETS = 100_000

_scoped_folder: ContextVar[Location | None] = ContextVar("scoped_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return spark_context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing ``scratch_scope`` exits."""
    parent = _scoped_folder.get() or _application_folder(spark, get_scratch_root(spark))
    return (parent / unique_name(label)).uri


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``spark`` if given.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports column pruning
    and gives the planner accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, scratch_path(spark, "table"), options)


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame using the compact Parquet write options."""
    return materialize(rows, options=get_compact_write_options(rows))


def materialize_bucketed(
    rows: DataFrame,
    key: str | Sequence[str],
    options: Mapping[str, str] | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joins on that key do not shuffle this side.

    Each task writes one file per bucket it has rows for, so each input partition should contain few distinct keys.
    Spark reads bucketing metadata only from the catalog, so the scratch directory is briefly registered as an
    external table. ``buckets`` defaults to the number of shuffle partitions.
    """
    spark = rows.sparkSession
    table_name = unique_name("starmill_scratch")
    buckets = min(
        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
    )
    table_ddl = build_external_table_ddl(
        scratch_path(spark, "table"), rows.schema, "parquet", options or {}
    )
    bucket_columns = ", ".join(map(quoted, [key] if isinstance(key, str) else key))
    spark.sql(
        f"CREATE TABLE {table_name} {table_ddl} CLUSTERED BY ({bucket_columns}) INTO {buckets} BUCKETS"
    )
    try:
        with temporary_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
            rows.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(compute(), spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Long-running streams need this after each batch."""
    folder = ManagedFolder(Location(spark, get_scratch_root(spark)), "starmill")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _write_and_reload(
    rows: DataFrame,
    spark: SparkSession,
    path: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    with temporary_settings(rows.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _application_folder(spark: SparkSession, parent: str) -> Location:
    folder = ManagedFolder(Location(spark, parent), "starmill")
    folder.remove_at_exit()
    return folder
