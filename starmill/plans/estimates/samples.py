"""Random samples for manual review."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.ranking import sample_per_group
from starmill.retail.tables import read_table

AUDIT_SAMPLE_SIZE = 20


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample 20 sales per store for an audit. The sample is deterministic for a given seed."""
    return sample_per_group(
        read_table(spark, data_dir, "raw_sales"),
        "store_id",
        "sale_id",
        AUDIT_SAMPLE_SIZE,
        seed,
    )
