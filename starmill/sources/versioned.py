"""Versioned Parquet tables with atomic appends and partition overwrites, which plain Parquet does not support."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructType

from starmill.functions import quoted
from starmill.functions.dates import date_of, month_start
from starmill.operators.frames import empty_frame, alias_columns
from starmill.sources.commits import CommitLog
from starmill.sources.files import Location, unique_name
from starmill.sources.parquet import COMPACT_WRITE_OPTIONS

AuditHook = Callable[[DataFrame], None]
Partition = Sequence[object]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_by_month(time_column: str) -> dict[str, Column]:
    """Return a layout that partitions by the month of a date or timestamp column."""
    return {"month_start": month_start(time_column)}


def partition_by_day(time_column: str) -> dict[str, Column]:
    """Return a layout that partitions by the day of a date or timestamp column."""
    return {"day_start": date_of(time_column)}


class VersionedTable:
    """A table where each write commits a new version, stored as ``<path>/write=<name>/[<partition>=<value>/]``.

    Data files are never modified or deleted, so a write can read the table it overwrites and earlier versions remain
    readable. A write with a streaming ``batch_id`` is skipped if that batch is already committed, which gives
    ``foreachBatch`` exactly-once semantics.

    Args:
        spark: The session used for reads.
        path: The table's root directory.
        layout: Partition column names mapped to date or integer expressions. A merge rewrites whole partitions,
            so larger tables need finer partitioning. Must not change between writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Mapping[str, Column] | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = dict(layout or {})
        self._root = Location(spark, path)
        self._log = CommitLog(self._root)

    def version(self) -> int:
        """Return the current version (1-based), or 0 before the first write."""
        return self._log.latest_version()

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed.

        A stream only ever retries its last batch. An earlier ID implies a different checkpoint and raises
        ``ValueError``.
        """
        if batch_id is None:
            return False
        last_batch = self._log.read().get("batch_id", -1)
        if batch_id < last_batch:
            raise ValueError(
                f"{self._root.uri} is at batch {last_batch}, so batch {batch_id} is not from its stream"
            )
        return batch_id == last_batch

    def notes(self) -> dict[str, str | None]:
        """Return the custom metadata stored with the current version."""
        return self._log.read().get("notes", {})

    def folders(self) -> list[str]:
        """Return the current version's data directories, relative to the table root."""
        return self._log.read().get("folders", [])

    def superseded_folders(self) -> list[str]:
        """Return the directories left by earlier versions and uncommitted writes.

        A retention job can expire these between loads.
        """
        write_folders = [
            name for name in self._root.child_names() if name.startswith("write=")
        ]
        return sorted(set(self._partition_folders(write_folders)) - set(self.folders()))

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partition values of ``rows`` to the driver."""
        return (
            rows.select(*alias_columns(self.layout)).distinct().collect()
            if self.layout
            else [()]
        )

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        *,
        version: int | None = None,
    ) -> DataFrame:
        """Read the current or an earlier version, optionally pruned to the given partitions."""
        manifest = self._log.read(version)
        if not manifest:
            raise FileNotFoundError(f"no table has been written to {self._root.uri}")
        folders = (
            manifest["folders"]
            if partitions is None
            else self._folders_of(manifest, partitions)
        )
        return self._scan(folders, StructType.fromJson(manifest["schema"]))

    def append(self, rows: DataFrame, *, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.replace(rows, partitions=[], batch_id=batch_id)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] | None = None,
        *,
        carried_over: DataFrame | None = None,
        audit: AuditHook | None = None,
        notes: Mapping[str, str | None] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions.

        Args:
            rows: The rows to write.
            partitions: The partitions to overwrite. Defaults to all.
            carried_over: Existing rows from those partitions to retain. They are copied without a shuffle.
            audit: Called with the new version after it is written but before it is committed. Raising aborts the
                commit.
            notes: Custom metadata, committed atomically with the rows.
            batch_id: The ID of the micro-batch that produced the rows.
        """
        if self.holds_batch(batch_id):
            return
        version = self.version()
        manifest = self._log.read(version)
        retained_folders = []
        if manifest and partitions is not None:
            retained_folders = sorted(
                set(manifest["folders"]) - set(self._folders_of(manifest, partitions))
            )
            rows = self._conform(rows, StructType.fromJson(manifest["schema"]))
        folders = retained_folders + self._write(rows, carried_over, version + 1)
        if audit is not None:
            audit(self._scan(folders, rows.schema))
        if notes is not None:
            manifest["notes"] = dict(notes)
        self._commit(version + 1, manifest, rows.schema, folders, batch_id)

    def adopt(
        self, source_dir: Location, schema: StructType, *, batch_id: int | None = None
    ) -> None:
        """Move a directory of Parquet files into the table without rewriting them.

        Appends if ``batch_id`` is given and overwrites the table otherwise. A missing directory is treated as empty.
        """
        if self.layout:
            raise ValueError(
                f"{self._root.uri} is partitioned, so it cannot take files as they are"
            )
        if self.holds_batch(batch_id):
            return
        version = self.version()
        manifest = self._log.read(version)
        folders = [] if batch_id is None else manifest.get("folders", [])
        if folders:
            self._conform(
                empty_frame(self.spark, schema), StructType.fromJson(manifest["schema"])
            )
        if source_dir.exists():
            folders.append(_folder_name(version + 1))
            source_dir.move_to(self._root.make_folder() / folders[-1])
        self._commit(version + 1, manifest, schema, folders, batch_id)

    def compact(self) -> None:
        """Compact the output of many appends into a single write, preserving the rows and the last batch ID."""
        self.replace(self.read())

    def _commit(
        self,
        version: int,
        manifest: dict,
        schema: StructType,
        folders: list[str],
        batch_id: int | None,
    ) -> None:
        manifest = manifest | {
            "schema": schema.jsonValue(),
            "layout": list(self.layout),
            "folders": folders,
        }
        self._log.commit(
            version, manifest if batch_id is None else manifest | {"batch_id": batch_id}
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._root.uri)
        return reader.parquet(
            *((self._root / folder).uri for folder in folders)
        ).select(*map(quoted, schema.names))

    def _write(
        self, rows: DataFrame, carried_over: DataFrame | None, version: int
    ) -> list[str]:
        output_df = rows.withColumns(self.layout)
        if not all(
            isinstance(output_df.schema[name].dataType, DateType | IntegralType)
            for name in self.layout
        ):
            raise TypeError(
                f"partitions must be dates or integers: {list(self.layout)}"
            )
        if self.layout:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", *self.layout)
        if carried_over is not None:
            output_df = output_df.unionByName(carried_over.withColumns(self.layout))
        folder = _folder_name(version)
        output_df.write.options(**COMPACT_WRITE_OPTIONS).partitionBy(
            list(self.layout)
        ).parquet((self._root / folder).uri)
        return self._partition_folders([folder])

    def _partition_folders(self, folders: list[str]) -> list[str]:
        for partition_column in self.layout:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self._root / folder).child_names()
                if name.startswith(f"{partition_column}=")
            ]
        return folders

    def _conform(self, rows: DataFrame, schema: StructType) -> DataFrame:
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self._root.uri} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return rows.select(*map(quoted, schema.names))

    def _folders_of(self, manifest: dict, partitions: Iterable[Partition]) -> list[str]:
        if manifest["layout"] != list(self.layout):
            raise ValueError(
                f"{self._root.uri} is laid out by {manifest['layout']}, not by {list(self.layout)}"
            )
        partition_paths = {
            "/".join(
                f"{name}={_NULL_PARTITION if value is None else value}"
                for name, value in zip(self.layout, partition, strict=True)
            )
            for partition in partitions
        }
        return [
            folder
            for folder in manifest["folders"]
            if folder.partition("/")[2] in partition_paths
        ]


def _folder_name(version: int) -> str:
    return f"write={unique_name(f'v{version:06d}')}"
