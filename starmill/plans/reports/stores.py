"""Store performance over time. Sales are pre-aggregated, so the date range bounds each window partition's size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    hour,
    lit,
    struct,
    when,
    year,
)

from starmill.functions.conditions import all_not_null
from starmill.functions.dates import date_key, month_index, weekend_flag
from starmill.functions.money import net_amount, amount_or_zero, safe_divide, total
from starmill.operators.dedup import keep_first
from starmill.operators.joins import lookup
from starmill.operators.series import fill_missing_dates
from starmill.retail.sales import sale_date, sale_month, sale_rows, total_net_amount
from starmill.retail.tables import read_table

TRAILING_DAYS = (7, 28)


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly store revenue with prior-month, prior-year and year-to-date values and year-over-year growth."""
    monthly_sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id", "order_datetime"))
        .groupBy("store_id", sale_month())
        .agg(total(net_amount()).alias("month_net"))
        .filter(all_not_null("month_net"))
    )
    store_window = Window.partitionBy("store_id").orderBy("month_index")
    ytd_window = Window.partitionBy("store_id", year("month_start")).orderBy(
        "month_index"
    )

    def lag_revenue(months: int) -> Column:
        return F.max("month_net").over(store_window.rangeBetween(-months, -months))

    with_comparisons = monthly_sales.withColumn(
        "month_index", month_index("month_start")
    ).select(
        *monthly_sales.columns,
        lag_revenue(1).alias("previous_month_net"),
        lag_revenue(12).alias("previous_year_net"),
        F.sum("month_net").over(ytd_window).alias("year_to_date_net"),
    )
    previous_year_net = col("previous_year_net")
    yoy_growth = safe_divide(col("month_net") - previous_year_net, previous_year_net)
    return with_comparisons.withColumn(
        "year_growth", when(previous_year_net > 0, yoy_growth)
    )


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue for every day from its first sale to its last, with trailing 7- and 28-day sums."""
    daily_sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id", "order_datetime"))
        .groupBy("store_id", sale_date())
        .agg(sale_rows(), total(net_amount()).alias("day_net"))
    )
    zero_filled_columns = {
        "sale_rows": coalesce("sale_rows", lit(0)),
        "day_net": amount_or_zero("day_net"),
    }
    daily_series = fill_missing_dates(
        daily_sales, ["store_id"], "sale_date"
    ).withColumns(zero_filled_columns)
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    return daily_series.withColumns(
        {
            f"net_{days}_days": F.sum("day_net").over(
                store_window.rowsBetween(1 - days, 0)
            )
            for days in TRAILING_DAYS
        }
    )


def weekend_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store format, hour of day and weekend flag, as defined by the date dimension."""
    hourly_sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id", "order_datetime"))
        .groupBy("store_id", sale_date(), hour("order_datetime").alias("sale_hour"))
        .agg(sale_rows(), total_net_amount())
        .withColumn("date_key", date_key("sale_date"))
    )
    store_formats = read_table(spark, data_dir, "raw_stores").select(
        "store_id", "store_format"
    )
    calendar = keep_first(read_table(spark, data_dir, "ref_calendar"), ["date_key"])
    calendar_flags = calendar.select("date_key", struct("is_weekend").alias("marked"))
    is_weekend = when(all_not_null("marked"), col("marked.is_weekend")).otherwise(
        weekend_flag("sale_date")
    )
    return (
        lookup(
            lookup(hourly_sales, store_formats, ["store_id"]),
            calendar_flags,
            ["date_key"],
            "left",
        )
        .groupBy("store_format", is_weekend.alias("is_weekend"), "sale_hour")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            count_distinct("sale_date").alias("sale_days"),
            F.sum("total_net_amount").alias("total_net_amount"),
        )
    )
