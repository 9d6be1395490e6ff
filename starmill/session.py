"""Spark session helpers and recommended settings for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the lookup table's partitions are small enough, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams that never drop late rows accumulate too much state to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Compressed data expands by 10x or more in memory during a sort or aggregation.
SMALL_TASK_BYTES = 16 << 20


def build_session(
    app_name: str = "starmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results never depend on these settings, so any other session works too."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings for actions that run inside the block.

    Only settings that the block changed are restored, so concurrent blocks leave the original configuration intact.
    """
    original_settings = {
        key: original_value
        for key, value in settings.items()
        if (original_value := spark.conf.get(key)) != value
    }
    for key in original_settings:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, original_value in original_settings.items():
            spark.conf.set(key, original_value)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap target partition sizes at ``SMALL_TASK_BYTES`` inside the block, keeping any smaller session settings."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    keys_to_override = [
        key for key in size_keys if parse_bytes(spark.conf.get(key)) > SMALL_TASK_BYTES
    ]
    return temporary_settings(
        spark, dict.fromkeys(keys_to_override, str(SMALL_TASK_BYTES))
    )
