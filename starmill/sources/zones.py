"""Directory layout of the data lake zones."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmill.sources.scratch import scratch_path


@dataclass(frozen=True)
class Zones:
    """Paths of the four data lake zones under a root, which may be a URI on any Hadoop-compatible file system."""

    root: str

    @property
    def raw(self) -> str:
        """Unmodified exports from the source systems."""
        return f"{self.root}/data/raw"

    @property
    def reference(self) -> str:
        """Manually maintained lookup tables, such as the calendar."""
        return f"{self.root}/data/reference"

    @property
    def staging(self) -> str:
        """Standardised records, snapshots and quarantine tables."""
        return f"{self.root}/output/staging"

    @property
    def curated(self) -> str:
        """Validated tables for reporting."""
        return f"{self.root}/output/curated"


def resolve_zones(spark: SparkSession, root: str | None) -> Zones:
    """Return the zones under ``root``, defaulting to a new scratch directory for runs with disposable output."""
    return Zones(root or scratch_path(spark, "lake"))
