"""Approximate distinct counts, quantiles and heavy hitters from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from starmill.functions.conditions import all_not_null
from starmill.functions.money import net_amount, total
from starmill.operators.frames import explode_records
from starmill.retail.sales import ORDER_KEY, is_member, sale_date, sale_month, sale_rows
from starmill.retail.tables import read_table
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import resolve_zones

# 2^13 HyperLogLog registers take at most 8 KB and have a standard error of about 1.2%.
LOG2_REGISTERS = 13
ACTIVE_WINDOW_DAYS = 30

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ID_COLUMNS = ("customer_id", "product_id", "store_id")
# With this many counters, the count error is below 0.2% of the rows. A 0.75% threshold therefore reports every id
# with at least 1% of the rows, and none with less than 0.5%.
MAX_TRACKED_KEYS = 2000
HOT_KEY_MIN_SHARE = 0.0075
# Merge sketches in two stages so that no single task has to merge a sketch from every input partition.
SKETCH_SHARDS = 256


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and month from persisted HLL sketches, merging them for the cube totals."""
    sketches = VersionedTable(
        spark, f"{resolve_zones(spark, root).curated}/buyer_sketches"
    )
    sketches.replace(
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id", "customer_id", "order_datetime"))
        .groupBy("store_id", sale_month())
        .agg(sale_rows(), _customer_sketch())
    )
    estimate = hll_sketch_estimate(hll_union_agg("customers")).alias(
        "customers_estimate"
    )
    return (
        sketches.read()
        .cube("store_id", "month_start")
        .agg(F.sum("sale_rows").alias("sale_rows"), estimate)
    )


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active members per channel over a trailing 30-day window by merging daily sketches."""
    daily_sketches = (
        read_table(spark, data_dir, "raw_sales")
        .filter(is_member() & all_not_null("order_datetime"))
        .groupBy("channel", sale_date())
        .agg(sale_rows(), _customer_sketch())
    )
    window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - ACTIVE_WINDOW_DAYS, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("customers").over(window))
    return daily_sketches.select(
        "channel", "sale_date", "sale_rows", estimate.alias("active_estimate")
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per store and channel."""
    order_totals = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null(*ORDER_KEY))
        .groupBy(*ORDER_KEY, "channel")
        .agg(total(net_amount()).alias("value"))
        .filter(all_not_null("value"))
    )
    quantiles = percentile_approx(
        "value", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return order_totals.groupBy("store_id", "channel").agg(
        count("*").alias("tickets"),
        *(quantiles[index].alias(name) for index, name in enumerate(TICKET_QUANTILES)),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with about 1% or more of the sales rows. Using their column as a distribution key causes data skew."""
    shard_sketches = (
        read_table(spark, data_dir, "raw_sales")
        .select(*ID_COLUMNS, (spark_partition_id() % SKETCH_SHARDS).alias("shard"))
        .select(
            "shard",
            explode_records(
                {"column_name": lit(name), "id": name} for name in ID_COLUMNS
            ),
        )
        .filter(all_not_null("id"))
        .groupBy("column_name", "shard")
        .agg(
            sale_rows(),
            call_function("approx_top_k_accumulate", "id", lit(MAX_TRACKED_KEYS)).alias(
                "sketch"
            ),
        )
    )
    column_sketches = shard_sketches.groupBy("column_name").agg(
        F.sum("sale_rows").alias("column_rows"),
        call_function("approx_top_k_combine", "sketch", lit(MAX_TRACKED_KEYS)).alias(
            "sketch"
        ),
    )
    top_keys = call_function("approx_top_k_estimate", "sketch", lit(MAX_TRACKED_KEYS))
    return column_sketches.select(
        "column_name",
        inline(top_keys).alias("key_value", "rows_estimate"),
        "column_rows",
    ).filter(col("rows_estimate") >= col("column_rows") * HOT_KEY_MIN_SHARE)


def _customer_sketch() -> Column:
    """Build an HLL sketch of customer ids, hashed first because the sketch ignores the empty string, a valid id."""
    return hll_sketch_agg(xxhash64("customer_id"), LOG2_REGISTERS).alias("customers")
