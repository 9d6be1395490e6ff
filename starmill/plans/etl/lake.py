"""Pipelines that extract from and publish to the data lake zones."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from starmill.functions.money import total
from starmill.operators.dimensions import star_join
from starmill.operators.frames import alias_columns, union_with_label
from starmill.plans.refusals import fall_back_to_empty_star
from starmill.quality import checks
from starmill.quality.gate import QualityError, enforce
from starmill.quality.profile import profile_columns
from starmill.retail.refresh import (
    acceptance_report,
    export_sources,
    extract,
    full_refresh,
    read_published,
    stage,
)
from starmill.retail.sales import sale_period, sale_rows, total_quantity
from starmill.retail.staging import staged_refresh
from starmill.retail.star import StarSchema, build_star_schema, flatten
from starmill.retail.tables import (
    SOURCE_TABLES,
    Sources,
    read_deliveries,
    read_sources,
    read_table,
)
from starmill.sources.curated import CuratedZone
from starmill.sources.scratch import scratch_path, scratch_scope
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import resolve_zones

# For each master table, maps the columns of the curated zone listing to their source columns.
LISTED_COLUMNS = {
    "raw_customers": {
        "code": "customer_id",
        "name": "last_name",
        "detail": "email",
        "since_date": "signup_date",
    },
    "raw_products": {
        "code": "product_id",
        "name": "product_name",
        "detail": "brand",
        "unit_cost": "unit_cost",
    },
    "raw_stores": {
        "code": "store_id",
        "name": "store_name",
        "detail": "city",
        "since_date": "opening_date",
    },
}
LISTED_SALES_COLUMNS = (
    "sale_sk",
    "sale_id",
    "date_key",
    "store_sk",
    "product_sk",
    "customer_sk",
    "order_datetime",
    "quantity",
    "net_amount",
    "channel",
    "loyalty_tier",
    "unit_cost",
    "region",
)


class SimulatedFailure(Exception):
    """Raised to abort the first attempt of a failure recovery test."""


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five sources to a scratch lake as CSV, read them back, and profile each column."""
    extracted = _round_trip_csv(spark, data_dir)
    profiles = {
        table: profile_columns(getattr(extracted, source))
        for source, table in SOURCE_TABLES.items()
    }
    return union_with_label(profiles, "table_name").select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "total_chars",
    )


def etl_full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the five sources as CSV, run a full refresh from them into ``root``, and return the published fact table.

    If the sources fail the quality gate, nothing is published and the result is empty.
    """
    zones = resolve_zones(spark, root)
    with scratch_scope(spark):
        try:
            full_refresh(
                spark, zones.root, sources=stage(_round_trip_csv(spark, data_dir))
            )
        except QualityError as error:
            return fall_back_to_empty_star(error).fact_sales
    return CuratedZone(spark, zones.curated).read("fact_sales")


def etl_staged_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a staged refresh without and then with the incremental deliveries, and return the final sales.

    Tables are read by catalog name, as a downstream consumer would read them. The result is empty if either refresh
    fails the quality gate.
    """
    zones = resolve_zones(spark, root)
    sources = read_sources(spark, data_dir)
    with scratch_scope(spark):
        try:
            staged_refresh(spark, zones.root, sources=sources)
            staged_refresh(
                spark,
                zones.root,
                sources=sources,
                deliveries=read_deliveries(spark, data_dir),
            )
        except QualityError as error:
            return _flatten_sales(fall_back_to_empty_star(error))
    schema = CuratedZone(spark, zones.curated).schema
    return _flatten_sales(
        StarSchema._make(spark.table(f"{schema}.{name}") for name in StarSchema._fields)
    )


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Test failure recovery by aborting a full refresh between the dimension and fact writes, then rerunning it.

    Returns the published sales per store and day, which must match those of an uninterrupted run. If the sources
    fail the quality gate, nothing is published and the result is empty.
    """

    def inject_failure(written_tables: list[str]) -> None:
        raise SimulatedFailure(f"stopped after writing {', '.join(written_tables)}")

    zones = resolve_zones(spark, root)
    sources = read_sources(spark, data_dir)
    with scratch_scope(spark):
        try:
            with suppress(SimulatedFailure), scratch_scope(spark):
                full_refresh(
                    spark,
                    zones.root,
                    sources=sources,
                    file_format="parquet",
                    on_written=inject_failure,
                )
            full_refresh(spark, zones.root, sources=sources, file_format="parquet")
        except QualityError as error:
            return _store_day_totals(fall_back_to_empty_star(error))
    return _store_day_totals(read_published(spark, zones.root))


def publication_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh and reconcile the published files with their sources: columns, row counts and row rules.

    The fact row count check catches sales dropped by the lookups, which the quality gate cannot detect. If the
    sources fail the quality gate, nothing is published and the result is empty.
    """
    zones = resolve_zones(spark, root)
    sources = read_sources(spark, data_dir)
    with scratch_scope(spark):
        try:
            full_refresh(spark, zones.root, sources=sources)
        except QualityError as error:
            return acceptance_report(fall_back_to_empty_star(error), sources).limit(0)
    return acceptance_report(read_published(spark, zones.root), sources)


def publish_curated_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the master tables as CSV, republish to replace the first release, and return the published rows."""
    zone = CuratedZone(spark, resolve_zones(spark, root).curated)
    master_tables = {name: read_table(spark, data_dir, name) for name in LISTED_COLUMNS}
    zone.publish(master_tables)
    zone.publish(master_tables)
    published = zone.read_together(master_tables)
    return union_with_label(
        {
            name: table.select(*alias_columns(LISTED_COLUMNS[name]))
            for name, table in published.items()
        },
        "table_name",
    )


def fact_parquet_by_month(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the fact table as Parquet partitioned by year and month, and return totals per partition.

    Partition pruning then lets a report on one period read only that period's files.
    """
    partition_columns = {
        "sale_year": year("order_datetime"),
        "sale_month": month("order_datetime"),
    }
    table = VersionedTable(
        spark,
        f"{resolve_zones(spark, root).curated}/fact_sales_by_month",
        layout=partition_columns,
    )

    def validate_write(written: DataFrame) -> None:
        enforce(
            [checks.column_set(written, fact.columns), checks.row_count(written, fact)]
        )

    with scratch_scope(spark):
        fact = build_star_schema(read_sources(spark, data_dir)).fact_sales.withColumns(
            partition_columns
        )
        table.replace(fact, audit=validate_write)
    return (
        table.read()
        .groupBy(*partition_columns)
        .agg(
            sale_rows(),
            *sale_period(),
            total_quantity(),
            total("net_amount").alias("total_net_amount"),
        )
    )


def _round_trip_csv(spark: SparkSession, data_dir: str) -> Sources:
    """Write the sources as gzipped CSV to a new scratch directory and read them back."""
    export_dir = scratch_path(spark, "export")
    export_sources(read_sources(spark, data_dir), export_dir, compression="gzip")
    return extract(spark, export_dir)


def _flatten_sales(star: StarSchema) -> DataFrame:
    return flatten(star, LISTED_SALES_COLUMNS)


def _store_day_totals(star: StarSchema) -> DataFrame:
    stores = star.dim_store.select("store_sk", "store_code")
    dates = star.dim_date.select("date_sk", "date_key")
    return (
        star_join(star.fact_sales, {"store_sk": stores, "date_sk": dates})
        .groupBy("store_code", "date_key")
        .agg(sale_rows(), total("net_amount").alias("total_net_amount"))
    )
