"""Refresh across all three zones: merge incremental data into staging, then validate and publish the star schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.concurrency import run_concurrently
from starmill.operators.dedup import keep_latest
from starmill.operators.frames import union_with_label, union_by_name
from starmill.retail.incremental import deduplicate_by_key
from starmill.retail.refresh import extract, full_refresh, stage
from starmill.retail.sales import validate_sales
from starmill.retail.star import StarSchema
from starmill.retail.tables import DELIVERY_ORDER, UPDATE_ORDER, MasterTables, Sources
from starmill.sources.parquet import COMPACT_WRITE_OPTIONS
from starmill.sources.scratch import materialize
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import Zones

# The natural key of each source and the ordering columns used to pick its latest delivered version.
DEDUPLICATION_SPECS = {
    "customers": ("customer_id", UPDATE_ORDER),
    "products": ("product_id", UPDATE_ORDER),
    "stores": ("store_id", UPDATE_ORDER),
    "sales": ("sale_id", DELIVERY_ORDER),
}

_PRECEDENCE_COLUMN = "_precedence"


def staged_refresh(
    spark: SparkSession,
    root: str,
    *,
    sources: Sources | None = None,
    deliveries: Mapping[str, DataFrame] | None = None,
    schema: str | None = None,
) -> StarSchema:
    """Deduplicate each source into staging, build the star schema from the staged tables, and publish it as Parquet.

    For each key, the latest delivered row is kept, falling back to the first exported row. The staging zone then
    contains ``merged_<source>``, rows with a null key in ``merged_<source>_quarantine``, and staged sales that cannot
    be loaded into the fact table in ``fact_sales_quarantine``. Quarantined rows include a ``reasons`` column.

    Args:
        spark: The Spark session.
        root: The root directory of the zones.
        sources: Tables to use instead of the CSV files under ``root``.
        deliveries: All row versions delivered since the export, keyed by source name.
        schema: The catalog schema in which to register the tables and the reporting view.

    Raises:
        QualityError: One or more checks failed; the previous release remains current.
    """
    sources, deliveries = sources or stage(extract(spark, root)), deliveries or {}
    if unknown_sources := sorted(set(deliveries) - set(DEDUPLICATION_SPECS)):
        raise ValueError(f"no source takes deliveries named {unknown_sources}")

    def write_staging_table(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{Zones(root).staging}/{name}")
        table.replace(df)
        return table.read()

    def merge_source(source: str, export_df: DataFrame) -> DataFrame:
        if source not in DEDUPLICATION_SPECS:
            return write_staging_table(f"merged_{source}", export_df)
        key, order_columns = DEDUPLICATION_SPECS[source]
        input_dfs = [export_df]
        dfs_by_precedence = {2: export_df}
        if source in deliveries:
            input_dfs.append(deliveries[source])
            latest_df = keep_latest(
                deliveries[source].dropna(subset=[key]), [key], order_columns
            ).select(export_df.columns)
            dfs_by_precedence[1] = materialize(latest_df, options=COMPACT_WRITE_OPTIONS)
        null_key_df = union_by_name(input_dfs).filter(col(key).isNull())
        write_staging_table(
            f"merged_{source}_quarantine",
            null_key_df.withColumn("reasons", lit(f"no_{key}")),
        )
        return write_staging_table(
            f"merged_{source}",
            deduplicate_by_key(
                union_with_label(dfs_by_precedence, _PRECEDENCE_COLUMN), key
            ).drop(_PRECEDENCE_COLUMN),
        )

    merge_tasks = {
        source: partial(merge_source, source, export_df)
        for source, export_df in sources._asdict().items()
    }
    staged = Sources(**run_concurrently(spark, merge_tasks))
    validated_df = validate_sales(
        staged.sales, MasterTables(staged.customers, staged.products, staged.stores)
    )
    write_staging_table(
        "fact_sales_quarantine", validated_df.filter(col("reasons").isNotNull())
    )
    filtered_sources = staged._replace(
        sales=staged.sales.dropna(subset=["order_datetime"])
    )
    return full_refresh(
        spark, root, sources=filtered_sources, file_format="parquet", schema=schema
    )
