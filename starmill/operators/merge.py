"""Keyed upserts into versioned tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.operators.joins import lookup, materialize_if_large, split_by_keys
from starmill.sources.scratch import materialize
from starmill.sources.versioned import AuditHook, VersionedTable

Combine = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 50


def merge_into(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    combine: Combine | None = None,
    search: Column | bool = True,
    audit: AuditHook | None = None,
    batch_id: int | None = None,
) -> None:
    """Upsert changes by key, rewriting only the affected partitions.

    Args:
        table: Target table. Created from ``changes`` if it does not exist.
        changes: Rows with the table's columns. Read several times, so materialize expensive inputs first.
        keys: Merge key columns, compared with null-safe equality.
        combine: Reduces the union of the changes and their matching target rows to the rows to keep. By
            default, the changes replace the matching rows.
        search: Where to look for matching rows outside the partitions of ``changes``: ``True`` to scan the whole
            table, a predicate to restrict the scan, or ``False`` if keys never move between partitions.
        audit: Hook that validates the merged table and can raise to abort the commit.
        batch_id: Streaming batch ID, used to skip replayed batches.
    """
    if table.holds_batch(batch_id):
        return
    if not table.version():
        table.replace(changes, audit=audit, batch_id=batch_id)
        return

    changed_keys = materialize_if_large(changes.select(*keys).distinct())

    def union_matches_with_changes(target_df: DataFrame) -> DataFrame:
        return lookup(
            target_df, changed_keys, keys, "left_semi", null_safe=True
        ).unionByName(changes)

    search_other_partitions = table.layout and search is not False
    affected_df = (
        union_matches_with_changes(table.read().filter(lit(search)))
        if search_other_partitions
        else changes
    )
    partitions = table.partitions_of(affected_df)
    target_df = table.read(partitions)
    merged_df = (
        changes if combine is None else combine(union_matches_with_changes(target_df))
    )
    unchanged_df = lookup(target_df, changed_keys, keys, "left_anti", null_safe=True)
    table.replace(
        merged_df, partitions, carried_over=unchanged_df, audit=audit, batch_id=batch_id
    )


class MergedTable:
    """A merge-on-read table for frequent small upserts, which are appended without reading existing data.

    Reads apply the pending ``changes`` to the ``base`` table. Only rows with changed keys are regrouped, so the
    base is scanned without a shuffle as long as the changes are small. Periodic compaction merges the changes
    into the base, rewriting each affected partition once for many merges.

    Args:
        spark: Spark session used for reads.
        path: Directory of the base table. Changes are stored in a sibling directory.
        layout: Partition spec of the base table.
        keys: Merge key columns, compared with null-safe equality.
        combine: Reduces rows to those to keep. Must give the same result applied incrementally or all at once.
        search: Takes the changes and returns the ``search`` argument for ``merge_into``.
        compact_every: Maximum number of pending merges before compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Mapping[str, Column],
        keys: Sequence[str],
        combine: Combine,
        search: Callable[[DataFrame], Column | bool] = lambda changes: True,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.base = VersionedTable(spark, path, layout)
        self.changes = VersionedTable(spark, f"{path}_changes")
        self.compact_every = compact_every
        self._keys = list(keys)
        self._combine = combine
        self._search = search

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether the streaming batch has already been merged."""
        return self.changes.holds_batch(batch_id)

    def exists(self) -> bool:
        """Return whether the base or changes table has a committed version."""
        return bool(self.base.version() or self.changes.version())

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows with the table's columns as pending changes, skipping replayed streaming batches."""
        if self.holds_batch(batch_id):
            return
        if len(self.changes.folders()) >= self.compact_every:
            self.compact()
        write = self.changes.append if self._has_pending() else self.changes.replace
        write(df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current snapshot with pending changes applied."""
        if not self._has_pending():
            return self.base.read()
        changes = self.changes.read()
        if not self.base.version():
            return self._combine(changes)
        matched_df, unchanged_df = split_by_keys(
            self.base.read(), changes.select(self._keys).distinct()
        )
        return unchanged_df.unionByName(self._combine(matched_df.unionByName(changes)))

    def compact(self) -> None:
        """Merge pending changes into the base table, recording their version in the same commit."""
        if self._has_pending():
            changes = materialize(self._combine(self.changes.read()))
            search = self._search(changes)
            version = self.changes.version()
            merge_into(
                self.base,
                changes,
                self._keys,
                combine=self._combine,
                search=search,
                batch_id=version,
            )

    def _has_pending(self) -> bool:
        version = self.changes.version()
        return version > 0 and not self.base.holds_batch(version)
