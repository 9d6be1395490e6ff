"""The curated zone, where sets of tables are published atomically."""

from collections.abc import Iterable, Mapping
from functools import partial
from hashlib import sha256
from typing import Literal, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starmill.concurrency import run_concurrently
from starmill.sources.catalog import Namespace
from starmill.sources.commits import CommitLog
from starmill.sources.csv_files import READER_OPTIONS, read_csv, write_csv
from starmill.sources.files import Location, unique_name
from starmill.sources.parquet import COMPACT_WRITE_OPTIONS

FileFormat = Literal["csv", "parquet"]

_RELEASES = "releases"


class StoredTable(TypedDict):
    """The location, file format and schema of one release of a table."""

    folder: str
    file_format: FileFormat
    schema: dict


class CuratedZone:
    """Tables stored under ``<zone>/releases/<table>/<release>/``, with one commit recording their current releases.

    Any catalog client can query the current data as ``<schema>.<table>`` without this library. A new release fully
    replaces the previous one. Nothing else in the zone is modified.

    Args:
        spark: The Spark session used for reads and writes.
        path: The zone's root directory.
        schema: The catalog schema in which to register the tables. Defaults to a name derived from the path.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._log = CommitLog(self._root)
        self.schema = (
            schema
            or f"curated_{sha256(self._root.absolute().uri.encode()).hexdigest()[:12]}"
        )

    def namespace(self) -> Namespace:
        """Return the catalog schema in which the tables are registered."""
        return Namespace(
            self.spark, self.schema, (self._root / _RELEASES).absolute().uri
        )

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: FileFormat = "csv"
    ) -> None:
        """Write the tables and publish them in a single commit."""
        self.release(self.write(tables, file_format))

    def write(
        self, tables: Mapping[str, DataFrame], file_format: FileFormat = "csv"
    ) -> dict[str, StoredTable]:
        """Write the tables and verify their columns and row counts. The data is not visible until ``release``."""
        return run_concurrently(
            self.spark,
            {
                name: partial(self._write_table, name, df, file_format)
                for name, df in tables.items()
            },
        )

    def release(self, written_tables: Mapping[str, StoredTable]) -> None:
        """Commit the written tables as the current releases. Other published tables are unaffected."""
        version = self._log.latest_version()
        self._log.commit(version + 1, {**self._log.read(version), **written_tables})
        self.register(written_tables)

    def register(self, names: Iterable[str] | None = None) -> None:
        """Register the current releases in the catalog. A session with a new catalog must call this once."""
        manifest = self._log.read()
        namespace = self.namespace()
        for name in manifest if names is None else names:
            path = (self._root / manifest[name]["folder"]).absolute().uri
            file_format = manifest[name]["file_format"]
            options = READER_OPTIONS if file_format == "csv" else {}
            namespace.expose(
                name,
                path,
                StructType.fromJson(manifest[name]["schema"]),
                file_format,
                options,
            )

    def paths(self) -> dict[str, str]:
        """Return the directory of each published table, for tools that read the files directly."""
        return {
            name: (self._root / metadata["folder"]).uri
            for name, metadata in self._log.read().items()
        }

    def superseded_paths(self) -> list[str]:
        """List superseded and uncommitted releases of published tables, for a retention job to expire between loads."""
        current_paths = self.paths()
        table_dirs = [self._root / _RELEASES / name for name in current_paths]
        release_paths = [
            (table_dir / name).uri
            for table_dir in table_dirs
            for name in table_dir.child_names()
        ]
        return sorted(set(release_paths) - set(current_paths.values()))

    def read(self, name: str) -> DataFrame:
        """Read a published table with the schema it was written with. Raises ``KeyError`` if it does not exist."""
        return self._read_table(self._log.read()[name])

    def read_together(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read published tables from one snapshot, so their keys stay consistent during a concurrent release."""
        manifest = self._log.read()
        return run_concurrently(
            self.spark,
            {name: partial(self._read_table, manifest[name]) for name in names},
        )

    def _read_table(self, metadata: StoredTable) -> DataFrame:
        path = (self._root / metadata["folder"]).uri
        schema = StructType.fromJson(metadata["schema"])
        if metadata["file_format"] == "csv":
            return read_csv(self.spark, path, schema, multiline=True)
        return self.spark.read.schema(schema).parquet(path)

    def _write_table(
        self, name: str, df: DataFrame, file_format: FileFormat
    ) -> StoredTable:
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(f"not a valid table name: {name!r}")
        release_dir = f"{_RELEASES}/{name}/{unique_name('release')}"
        path = (self._root / release_dir).uri
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        if file_format == "csv":
            write_csv(observed_df, path)
            written_df = self.spark.read.options(**READER_OPTIONS).csv(path)
        elif file_format == "parquet":
            observed_df.write.options(**COMPACT_WRITE_OPTIONS).parquet(path)
            written_df = self.spark.read.parquet(path)
        else:
            raise ValueError(f"unknown file format: {file_format!r}")
        if written_df.columns != df.columns:
            raise OSError(
                f"{path} holds the columns {written_df.columns}, not {df.columns}"
            )
        if (written_count := written_df.count()) != observation.get["rows"]:
            raise OSError(
                f"{path} holds {written_count} rows, not {observation.get['rows']}"
            )
        return StoredTable(
            folder=release_dir, file_format=file_format, schema=df.schema.jsonValue()
        )
