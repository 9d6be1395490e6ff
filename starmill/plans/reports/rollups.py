"""Rollup and cube aggregations for dashboards, with exact distinct customer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, count_if

from starmill.functions.conditions import all_not_null
from starmill.functions.money import total
from starmill.operators.joins import lookup
from starmill.operators.rollups import (
    cube_grouping_sets,
    rollup_grouping_sets,
    aggregate_grouping_sets,
)
from starmill.retail.sales import (
    sale_month,
    sale_rows,
    total_net_amount,
    total_quantity,
)
from starmill.retail.tables import read_table

STORE_HIERARCHY = ("region", "state", "city", "store_id")
CUBE_DIMENSIONS = ("month_start", "channel", "payment_type")


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by store, city, state and region, with a grand total. ``depth`` counts a row's grouping columns."""
    customer_totals = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id"))
        .groupBy("store_id", "customer_id")
        .agg(sale_rows(), total_quantity(), total_net_amount())
    )
    with_hierarchy = lookup(
        customer_totals,
        read_table(spark, data_dir, "raw_stores").select(*STORE_HIERARCHY),
        ["store_id"],
    )
    measures = ["sale_rows", "total_quantity", "total_net_amount"]
    return aggregate_grouping_sets(
        with_hierarchy,
        STORE_HIERARCHY,
        rollup_grouping_sets(STORE_HIERARCHY),
        measures,
        "customer_id",
    ).select(
        (len(STORE_HIERARCHY) - bit_count("rolled_up")).alias("depth"),
        *STORE_HIERARCHY,
        "sale_rows",
        col("members").alias("customers"),
        "total_quantity",
        "total_net_amount",
    )


def channel_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, channel and payment type. ``rolled_up`` is a bitmask of the omitted dimensions."""
    customer_totals = (
        read_table(spark, data_dir, "raw_sales")
        .groupBy(sale_month(), "channel", "payment_type", "customer_id")
        .agg(
            sale_rows(),
            count_if(col("discount") > 0).alias("discounted_rows"),
            total("discount").alias("total_discount"),
            total_net_amount(),
        )
    )
    measures = ["sale_rows", "discounted_rows", "total_discount", "total_net_amount"]
    return aggregate_grouping_sets(
        customer_totals,
        CUBE_DIMENSIONS,
        cube_grouping_sets(CUBE_DIMENSIONS),
        measures,
        "customer_id",
    ).select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "sale_rows",
        "discounted_rows",
        col("members").alias("customers"),
        "total_discount",
        "total_net_amount",
    )
