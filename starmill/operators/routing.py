"""Route rows to an accepted table or a quarantine table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from starmill.functions import ColumnOrName
from starmill.sources.files import Location, ManagedFolder
from starmill.sources.versioned import VersionedTable

_TARGET_COLUMN = "routed_to"


@dataclass(frozen=True)
class Intake:
    """A pair of tables for valid and quarantined rows. Every input row is written to exactly one of them."""

    accepted: VersionedTable
    quarantine: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Intake":
        """Create an intake with the accepted table at ``path`` and the quarantine table at ``<path>_quarantine``."""
        return cls(
            VersionedTable(spark, path), VersionedTable(spark, f"{path}_quarantine")
        )

    def route(
        self,
        df: DataFrame,
        is_good: Column,
        accepted_columns: Sequence[ColumnOrName],
        quarantine_columns: Sequence[ColumnOrName],
        *,
        batch_id: int | None = None,
    ) -> None:
        """Load both tables in one partitioned write, appending for a streaming batch and overwriting otherwise."""
        spark = df.sparkSession
        tables = {"accepted": self.accepted, "quarantine": self.quarantine}
        routed_df = df.select(
            when(is_good, "accepted").otherwise("quarantine").alias(_TARGET_COLUMN),
            struct(*accepted_columns).alias("accepted"),
            struct(*quarantine_columns).alias("quarantine"),
        )
        schemas = {target: routed_df.schema[target].dataType for target in tables}
        col_exprs = defaultdict(list)
        for target, schema in schemas.items():
            for name in schema.names:
                col_exprs[name].append(
                    when(col(_TARGET_COLUMN) == target, col(target)[name])
                )

        staging_dir = ManagedFolder(Location(spark, self.accepted.path), "draft")
        try:
            flat_df = routed_df.select(
                _TARGET_COLUMN,
                *(coalesce(*exprs).alias(name) for name, exprs in col_exprs.items()),
            )
            flat_df.write.partitionBy(_TARGET_COLUMN).parquet(
                staging_dir.uri, mode="append"
            )
            for target, table in tables.items():
                table.adopt(
                    staging_dir / f"{_TARGET_COLUMN}={target}",
                    schemas[target],
                    batch_id=batch_id,
                )
        finally:
            staging_dir.remove()
