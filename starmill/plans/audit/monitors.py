"""Profiles and alerts for monitoring source data over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    when,
)

from starmill.functions.conditions import all_not_null
from starmill.functions.dates import seconds_between
from starmill.operators.frames import union_with_label
from starmill.operators.joins import lookup, materialize_if_large
from starmill.operators.quantiles import cumulative_histogram, percentile
from starmill.operators.series import with_baselines
from starmill.quality.profile import profile_columns
from starmill.retail.sales import (
    count_master_ids,
    is_orphan,
    sale_date,
    sale_month,
    sale_rows,
    with_master_matches,
)
from starmill.retail.tables import read_masters, read_table

BASELINE_DAYS = 28
# Alert when daily volume falls below a quarter of the baseline daily mean.
VOLUME_DROP_FACTOR = 4
# Alert when there are at least three orphan rows and the orphan rate exceeds three times the baseline rate.
MIN_SPIKE_ORPHANS = 3
SPIKE_FACTOR = 3

MIN_GAP_DAYS = 3
LATE_AFTER_SECONDS = 86_400

# A price is an outlier if it is above twice or below half the median, given at least five sales.
OUTLIER_FACTOR = 2
MIN_PRICED_SALES = 5
# Prices are ranked in slices of this many currency units, capping a window partition at 100,000 distinct prices.
PRICE_SLICE_WIDTH = 1000


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count, distinct count, min, max and mode of each sales and customer column."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name))
        for name in ("raw_sales", "raw_customers")
    }
    return union_with_label(profiles, "table_name").drop("total_chars")


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with low sales volume or a spike in orphan rows relative to the preceding four weeks."""
    sales = read_table(spark, data_dir, "raw_sales").filter(
        all_not_null("order_datetime")
    )
    daily_counts = (
        with_master_matches(sales, count_master_ids(read_masters(spark, data_dir)))
        .groupBy(sale_date())
        .agg(sale_rows(), count_if(is_orphan()).alias("orphan_rows"))
    )
    row_count = col("sale_rows")
    orphan_count = col("orphan_rows")
    baseline_rows = col("base_rows")
    baseline_orphans = col("base_orphans")
    is_rate_spike = (
        _to_decimal(orphan_count) * baseline_rows
        > _to_decimal(baseline_orphans) * row_count * SPIKE_FACTOR
    )
    alerts = {
        "low_volume": row_count * BASELINE_DAYS * VOLUME_DROP_FACTOR < baseline_rows,
        "orphan_spike": (orphan_count >= MIN_SPIKE_ORPHANS) & is_rate_spike,
    }
    baselines = {"base_rows": "sale_rows", "base_orphans": "orphan_rows"}
    return with_baselines(
        daily_counts, "sale_date", baselines, BASELINE_DAYS
    ).withColumns(alerts)


def store_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between each store's sale dates, which may indicate missing files or store closures."""
    sales = read_table(spark, data_dir, "raw_sales").filter(
        all_not_null("store_id", "order_datetime")
    )
    active_days = sales.select("store_id", sale_date()).distinct()
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    gaps = active_days.select(
        "store_id",
        date_add("sale_date", 1).alias("gap_start"),
        date_sub(next_sale_date, 1).alias("gap_end"),
        (datediff(next_sale_date, "sale_date") - 1).alias("silent_days"),
    )
    return gaps.filter(col("silent_days") >= MIN_GAP_DAYS)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion lag statistics per store, in seconds, to help choose load cutoffs."""
    deliveries = (
        read_table(spark, data_dir, "sales_feed")
        .filter(all_not_null("order_datetime"))
        .select(
            "delivery_id",
            "store_id",
            seconds_between("order_datetime", "received_at").alias("lag"),
        )
        .distinct()
    )
    lag, row_count = col("lag"), col("value_rows")
    histogram = cumulative_histogram(
        deliveries, ["store_id"], "lag", slice_width=LATE_AFTER_SECONDS
    )
    return histogram.groupBy("store_id").agg(
        F.sum(row_count).alias("deliveries"),
        F.sum(when(lag < 0, row_count).otherwise(0)).alias("early_rows"),
        F.sum(when(lag > LATE_AFTER_SECONDS, row_count).otherwise(0)).alias(
            "late_rows"
        ),
        percentile("lag", 50).alias("median_lag"),
        percentile("lag", 95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's exact monthly median, such as point-of-sale entry errors."""
    sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("product_id", "order_datetime", "unit_price"))
        .select(
            "sale_id",
            "order_datetime",
            "store_id",
            "product_id",
            "unit_price",
            sale_month(),
        )
    )
    group_by = ["product_id", "month_start"]
    median_prices = (
        cumulative_histogram(
            sales, group_by, "unit_price", slice_width=PRICE_SLICE_WIDTH
        )
        .groupBy(*group_by)
        .agg(
            percentile("unit_price", 50).alias("median_price"),
            F.sum("value_rows").alias("group_rows"),
        )
        .filter(col("group_rows") >= MIN_PRICED_SALES)
    )
    price = col("unit_price")
    median = col("median_price")
    is_outlier = (price > median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR < median)
    return (
        lookup(sales, materialize_if_large(median_prices), group_by)
        .filter(is_outlier)
        .drop("month_start")
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow when multiplying large counts."""
    return count.cast("decimal(19,0)")
