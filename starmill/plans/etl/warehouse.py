"""Warehouse loads and reporting queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.concurrency import run_concurrently
from starmill.functions.money import total
from starmill.operators.frames import count_rows, union_with_label
from starmill.quality.constraints import ColumnSpec, TableSpec
from starmill.retail.sales import sale_rows, total_quantity
from starmill.retail.star import (
    amount_columns,
    build_dimensions,
    build_star_schema,
    fact_rows,
)
from starmill.retail.tables import read_sources
from starmill.retail.warehouse import (
    DAILY_CHANNEL_VIEW,
    create_daily_channel_view,
    load_warehouse,
)
from starmill.sources.catalog import Namespace
from starmill.sources.files import unique_name
from starmill.sources.scratch import (
    materialize_with_cleanup,
    scratch_path,
    scratch_scope,
)

FACT_LAYOUTS = ("store_sk", "date_sk")


def sales_daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, units and transactions per date and channel from the reporting view.

    The view and its underlying ``dim_date`` and ``fact_sales`` temp views stay registered in the session. This
    ``fact_sales`` omits ``sale_sk`` to avoid the sort needed to generate it. The fact tables from ``warehouse_load``
    and ``etl_staged_refresh`` include it.
    """
    sources = read_sources(spark, data_dir)
    dimensions = build_dimensions(sources)
    fact_rows(sources.sales, dimensions).createOrReplaceTempView("fact_sales")
    dimensions.dim_date.createOrReplaceTempView("dim_date")
    create_daily_channel_view(spark)
    return spark.table(DAILY_CHANNEL_VIEW)


def warehouse_load(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load the star schema into typed catalog tables, and return loaded and rejected row counts per table."""
    namespace = namespace or _scratch_namespace(spark)

    def load_and_count() -> DataFrame:
        star = build_star_schema(read_sources(spark, data_dir))
        load_warehouse(star, namespace)
        # Both counts come from file footers, so no column data is rescanned.
        loaded_counts = count_rows(
            {name: namespace.read(name) for name in star._fields}, "loaded_rows"
        )
        row_counts = loaded_counts.join(
            count_rows(star._asdict(), "offered"), "table_name"
        )
        return row_counts.withColumn(
            "rejected_rows", col("offered") - col("loaded_rows")
        ).drop("offered")

    return materialize_with_cleanup(spark, load_and_count)


def warehouse_daily_channel(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Load the warehouse and answer from its stored view, which unlike ``sales_daily_channel`` omits rejected rows."""
    namespace = namespace or _scratch_namespace(spark)
    with scratch_scope(spark):
        load_warehouse(build_star_schema(read_sources(spark, data_dir)), namespace)
    return namespace.read(DAILY_CHANNEL_VIEW)


def fact_hash_layout(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the fact table once bucketed by store and once by date, and aggregate each copy by its bucket key."""
    namespace = namespace or _scratch_namespace(spark)
    with scratch_scope(spark):
        fact = build_star_schema(read_sources(spark, data_dir)).fact_sales
        columns = tuple(ColumnSpec(name, data_type) for name, data_type in fact.dtypes)
        specs = {
            key: TableSpec(f"fact_sales_by_{key}", "sale_sk", columns, key)
            for key in FACT_LAYOUTS
        }
        run_concurrently(
            spark,
            {
                key: partial(namespace.load, spec, fact, amount_columns())
                for key, spec in specs.items()
            },
        )
    totals = {
        key: namespace.read_by_split(spec.name)
        .groupBy(col(key).alias("key_value"))
        .agg(
            sale_rows(), total_quantity(), total("net_amount").alias("total_net_amount")
        )
        for key, spec in specs.items()
    }
    return union_with_label(totals, "layout")


def _scratch_namespace(spark: SparkSession) -> Namespace:
    return Namespace(spark, unique_name("retail"), scratch_path(spark, "warehouse"))
